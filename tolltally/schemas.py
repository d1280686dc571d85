"""Column names and types of the feed, the tickets and the stored tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The 22 positional fields of a call ticket, in order.
TICKET_FIELDS = [
    "direction", "date", "start_time", "duration", "extension",
    "origin_number", "dialed_number", "route_in", "trunk_in", "route_out",
    "trunk_out", "password", "project", "mcdu", "bytes", "ring", "vdn",
    "internal_center", "conference", "manager_key_dest", "manager_key_origin",
    "ticket_center",
]

TICKET_TAG = "TICKET:"
CACHE_TAG = "CACHE:"

# Error reasons, worded as the billing system has always stored them.
TICKET_DECODING_FAIL = "Ticket decoding fail"
CALL_DECODING_FAIL = "Call decoding fail"
NULL_CALL = "Null Call"
CALL_ALREADY_EXISTS = "Call already exists"
STATUS_UNREADABLE = "Failled to get Call status"
UNKNOWN_ERROR = "Unknown error"
GROUPING_ERROR_PREFIX = "Error grouping data for "

# Columns of a rated call, in output order.
CALL_COLUMNS = [
    "client_id", "call_date", "start_ts", "origin_center_id", "company_id",
    "collect_center_id", "center_id", "extension", "password",
    "dialed_number", "route_in", "route_out", "trunk_in", "trunk_out",
    "duration", "status_id", "supplier_id", "service_plan_id", "cobilling",
    "default_contract", "cost",
]

STORED_CALL_COLUMNS = ["call_key", "seq", "message"] + CALL_COLUMNS

COST_TYPE = T.DecimalType(28, 6)

MESSAGES_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("ingest_ts", T.TimestampType()),
])

PAYLOADS_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("partition_key", T.StringType()),
    T.StructField("data", T.BinaryType()),
    T.StructField("arrival_ts", T.TimestampType()),
])

DROP_LINES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

CENTERS_SCHEMA = T.StructType([
    T.StructField("collect_center_id", T.LongType()),
    T.StructField("client_id", T.IntegerType()),
    T.StructField("company_id", T.IntegerType()),
    T.StructField("origin_center_id", T.IntegerType()),
    T.StructField("center_id", T.IntegerType()),
    T.StructField("center_name", T.StringType()),
])

TARIFFS_SCHEMA = T.StructType([
    T.StructField("tariff_id", T.LongType()),
    T.StructField("client_id", T.IntegerType()),
    T.StructField("prefix", T.StringType()),
    T.StructField("supplier_id", T.IntegerType()),
    T.StructField("service_plan_id", T.IntegerType()),
    T.StructField("status_id", T.IntegerType()),
    T.StructField("cobilling", T.BooleanType()),
    T.StructField("rate_per_second", T.DecimalType(12, 6)),
])

PRICE_LIST_SCHEMA = T.StructType([
    T.StructField("client_id", T.LongType()),
    T.StructField("prefix", T.StringType()),
    T.StructField("supplier_id", T.IntegerType()),
    T.StructField("service_plan_id", T.IntegerType()),
    T.StructField("status_id", T.IntegerType()),
    T.StructField("cobilling", T.BooleanType()),
    T.StructField("default_contract", T.BooleanType()),
    T.StructField("rate_per_second", T.DecimalType(12, 6)),
    T.StructField("revised_rate", T.DecimalType(12, 6)),
])

PLAN_TOTALS_SCHEMA = T.StructType([
    T.StructField("load_id", T.StringType()),
    T.StructField("client_id", T.IntegerType()),
    T.StructField("call_date", T.DateType()),
    T.StructField("service_plan_id", T.IntegerType()),
    T.StructField("duration", T.LongType()),
    T.StructField("cost", COST_TYPE),
    T.StructField("quantity", T.LongType()),
])

RANGE_REQUESTS_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("client_id", T.IntegerType()),
    T.StructField("begin_date", T.DateType()),
    T.StructField("end_date", T.DateType()),
    T.StructField("action", T.StringType()),
    T.StructField("requested_ts", T.TimestampType()),
])

TABLE_SCHEMAS = {
    "messages": MESSAGES_SCHEMA,
    "payloads": PAYLOADS_SCHEMA,
    "drop_lines": DROP_LINES_SCHEMA,
    "centers": CENTERS_SCHEMA,
    "tariffs": TARIFFS_SCHEMA,
    "price_list": PRICE_LIST_SCHEMA,
    "plan_totals": PLAN_TOTALS_SCHEMA,
    "range_requests": RANGE_REQUESTS_SCHEMA,
}

ERRORS_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("error_ts", T.TimestampType()),
    T.StructField("reason", T.StringType()),
    T.StructField("message", T.StringType()),
])
