"""Column layouts of the landed exports and the typed tables built from them."""

from __future__ import annotations

from pyspark.sql import types as T

# The 47 fields of a service-desk ticket export, in export order.
TICKET_FIELDS = [
    "ticket_id", "ticket_type", "customer", "status", "time_zone",
    "created_time", "initiator", "category", "sub_category", "issue_type",
    "monitored_attribute", "rfo", "priority", "vendor_docket", "third_party_ref",
    "down_at", "up_at", "ci_name", "ci_ip", "ci_critical",
    "ci_location", "title", "owner", "assigned_group", "support_type",
    "requestor", "contact_channel", "requestor_email", "requestor_cc", "requestor_phone",
    "requestor_location", "resolved_on", "resolved_time", "closed_time", "resolved_by",
    "closed_by", "branch_name", "branch_code", "city", "state",
    "ci_vendor", "product", "incident_vendor", "service_location", "reported_by",
    "vip_user", "change_ref",
]

# A landed line is wide enough when its first 40 fields (ticket_id .. state) are present.
TICKET_REQUIRED_WIDTH = 40

# Typed columns of the ticket table; every other field stays a string.
TICKET_INT_FIELDS = ("priority", "vip_user")
TICKET_TIMESTAMP_FIELDS = ("created_time", "down_at", "up_at", "resolved_on", "closed_time")

# Metadata columns that travel with each landed export line.
TICKET_LINE_META = ["source_file", "line_no", "exported_at", "landed_at"]


def ticket_field_type(name: str) -> T.DataType:
    if name == "ticket_id":
        return T.LongType()
    if name in TICKET_INT_FIELDS:
        return T.IntegerType()
    if name in TICKET_TIMESTAMP_FIELDS:
        return T.TimestampNTZType()
    return T.StringType()


# Landed export rows: file metadata, then all 47 fields as raw strings.
TICKET_EXPORT_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("exported_at", T.TimestampNTZType()),
        T.StructField("landed_at", T.TimestampNTZType()),
    ]
    + [T.StructField(f, T.StringType()) for f in TICKET_FIELDS]
)

# A ticket export file as delivered: 47 positional all-string CSV fields.
TICKET_CSV_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in TICKET_FIELDS])

# The 14 fields of a blocked-file export line, in export order (file name at position 9).
BLOCK_FIELDS = [
    "rule_name", "event_time", "computer_name", "user_name", "process_name",
    "file_path", "policy_name", "file_hash", "publisher", "file_name",
    "description", "severity", "platform", "event_id",
]
BLOCK_REQUIRED_WIDTH = 10

BLOCK_EVENTS_SCHEMA = T.StructType(
    [
        T.StructField("export_file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
    ]
    + [T.StructField(f, T.StringType()) for f in BLOCK_FIELDS]
)

BLOCK_CSV_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in BLOCK_FIELDS])

# Positions of the VM disk inventory export that the storage pages use.
PARTITION_FIELDS = [
    "vm", "disk", "capacity_mb", "free_mb", "free_pct", "consumed_mb", "purpose",
    "tier", "owner", "annotation", "cluster", "host", "os",
]

ALERT_MAILS_SCHEMA = T.StructType(
    [
        T.StructField("message_id", T.LongType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("subject", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)

PORTAL_HITS_SCHEMA = T.StructType(
    [
        T.StructField("hit_id", T.LongType()),
        T.StructField("principal", T.StringType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("page", T.StringType()),
        T.StructField("status", T.IntegerType()),
    ]
)

FETCHED_PAGES_SCHEMA = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("lookup_key", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)
