"""opslens: IT-operations analytics on Spark.

Service-desk ticket warehousing and team reports, text extraction from fetched
pages and alert mails, blocked-file attribution and hash/URL reputation, VM disk
capacity and health reports, and directory-account audits, all written as
DataFrame and Structured Streaming plans.

Sub-packages:

* ``sources``   - table loading, file scans, sinks and the versioned table store
* ``functions`` - Column-expression helpers (cleaning, typing, text, URLs)
* ``operators`` - reusable DataFrame-to-DataFrame operators (keyed picks,
  membership, table maintenance, sessions, lookups)
* ``plans``     - the end-to-end jobs per domain: tickets, caches, security,
  storage, accounts
* ``streaming`` - Structured Streaming twins of the incremental jobs
"""

__version__ = "0.1.0"
