"""Column names, value domains and table schemas of the star schema."""

from __future__ import annotations

from pyspark.sql import types as T

# The eight fields of a request extract, in extract order.
REQUEST_FIELDS = [
    "request_id",
    "customer_id",
    "supplier_id",
    "operator_id",
    "requested_at",
    "amount",
    "duration_min",
    "status",
]
# Landing metadata carried by the raw request table next to the eight fields.
LANDING_FIELDS = ["received_at", "source_file"]

CUSTOMER_FIELDS = ["customer_id", "zone", "signup_date"]
SUPPLIER_FIELDS = ["supplier_id", "supplier_name", "supply_category", "zone"]
OPERATOR_FIELDS = ["operator_id", "zone", "activity"]

# Raw extract table names, keyed by the star-schema table they feed.
EXTRACTS = {
    "requests": "service_requests",
    "customers": "customer_records",
    "suppliers": "supplier_records",
    "operators": "operator_records",
}
SERVICE_ZONES = "service_zones"
ACTIVITY_SETTINGS = "activity_settings"

# Request statuses: completed, cancelled, late.
COMPLETED = "completata"
CANCELLED = "annullata"
LATE = "in ritardo"
VALID_STATUSES = [COMPLETED, CANCELLED, LATE]

# Italian weekday names, Monday first; fixed, never taken from a locale.
WEEKDAY_NAMES = ["Lunedì", "Martedì", "Mercoledì", "Giovedì", "Venerdì", "Sabato", "Domenica"]

# Key column and the columns that must not be null, per star-schema table.
KEYS = {
    "requests": "request_id",
    "customers": "customer_id",
    "suppliers": "supplier_id",
    "operators": "operator_id",
}
REQUIRED = {
    "requests": ["request_id", "customer_id", "supplier_id", "operator_id", "requested_at", "status"],
    "customers": CUSTOMER_FIELDS,
    "suppliers": SUPPLIER_FIELDS,
    "operators": OPERATOR_FIELDS,
}

# Quarantine reasons, in the order they are tested.
NULL_REQUIRED = "null_required"
UNPARSEABLE = "unparseable"
DUPLICATE_KEY = "duplicate_key"
ORPHAN_CUSTOMER = "orphan_customer"
ORPHAN_SUPPLIER = "orphan_supplier"
ORPHAN_OPERATOR = "orphan_operator"
REASONS = [NULL_REQUIRED, UNPARSEABLE, DUPLICATE_KEY, ORPHAN_CUSTOMER, ORPHAN_SUPPLIER, ORPHAN_OPERATOR]

MONEY = T.DecimalType(18, 2)

CUSTOMERS_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.StringType(), False),
        T.StructField("zone", T.StringType(), False),
        T.StructField("signup_date", T.DateType(), False),
    ]
)
SUPPLIERS_SCHEMA = T.StructType(
    [
        T.StructField("supplier_id", T.StringType(), False),
        T.StructField("supplier_name", T.StringType(), False),
        T.StructField("supply_category", T.StringType(), False),
        T.StructField("zone", T.StringType(), False),
    ]
)
OPERATORS_SCHEMA = T.StructType(
    [
        T.StructField("operator_id", T.StringType(), False),
        T.StructField("zone", T.StringType(), False),
        T.StructField("activity", T.StringType(), False),
    ]
)
DATES_SCHEMA = T.StructType(
    [
        T.StructField("date_key", T.IntegerType(), False),
        T.StructField("date", T.DateType(), False),
        T.StructField("year", T.IntegerType(), False),
        T.StructField("month", T.IntegerType(), False),
        T.StructField("day", T.IntegerType(), False),
        T.StructField("weekday_name", T.StringType(), False),
        T.StructField("weekend", T.IntegerType(), False),
    ]
)
REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.StringType(), False),
        T.StructField("customer_id", T.StringType(), False),
        T.StructField("supplier_id", T.StringType(), False),
        T.StructField("operator_id", T.StringType(), False),
        T.StructField("requested_at", T.TimestampNTZType(), False),
        T.StructField("amount", MONEY, True),
        T.StructField("duration_min", T.IntegerType(), True),
        T.StructField("status", T.StringType(), False),
        T.StructField("date_key", T.IntegerType(), False),
    ]
)
QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType(), False),
        T.StructField("reason", T.StringType(), False),
        T.StructField("key_value", T.StringType(), True),
        T.StructField("record", T.StringType(), False),
    ]
)
STAR_SCHEMA = {
    "customers": CUSTOMERS_SCHEMA,
    "suppliers": SUPPLIERS_SCHEMA,
    "operators": OPERATORS_SCHEMA,
    "dates": DATES_SCHEMA,
    "requests": REQUESTS_SCHEMA,
}

# All eight request fields as text, the shape of a raw or re-exported extract.
RAW_REQUESTS_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in REQUEST_FIELDS])
LANDED_REQUESTS_SCHEMA = T.StructType(
    RAW_REQUESTS_SCHEMA.fields
    + [
        T.StructField("received_at", T.TimestampNTZType(), True),
        T.StructField("source_file", T.StringType(), True),
    ]
)
