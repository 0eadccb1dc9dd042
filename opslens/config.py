"""Site settings: the names, lists and thresholds a deployment chooses.

Every site-specific constant the jobs need is a field here, so a job is the same
plan for any site; only the settings differ.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Site:
    # List files (rows of the ``list_lines`` table) by file name.
    team_file: str = "users.txt"
    excluded_issues_file: str = "issues.txt"
    sources_file: str = "sources.txt"
    removals_file: str = "removals.txt"
    filters_prefix: str = "filters/"

    # Ticket scope and the change list that links tickets to change records.
    team_group: str = "Ops-Core"
    change_list_id: str = "{3f2a9c10-5b7e-4d21-9a0c-1e6b7d8f0a11}"
    handoff_ticket_type: str = "Incident"

    # Lookups: attempts per key, and the URL reputation request prefix.
    max_attempts: int = 3
    url_lookup_prefix: str = "https://lookup.example/v1/check?url="

    # Storage pages.
    storage_owner: str = "OPS"
    free_pct_threshold: float = 10.0
    system_disk: str = "C:\\"
    production_tier: str = "Prod"

    # Directory and portal access.
    viewer_group_rdn: str = "CN=Storage Viewers"
    domain: str = "CORP"
    idle_gap_seconds: int = 600


DEFAULT_SITE = Site()
