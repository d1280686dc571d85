"""Operator requests on one client's day range, end day excluded.

A request selects rows whose client equals the request's client (numeric
equality, so client 1 never matches client 10) and whose call day lies in
[begin_date, end_date). A request whose end is on or before its begin
selects nothing. Requests are few; they are broadcast after a bounded count
proves it, which turns the range test into a broadcast hash join on the
client with a day filter — no shuffle of the large side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tolltally.operators.rating import sized_broadcast
from tolltally.schemas import COST_TYPE

SCAN, DELETE, RERATE = "scan", "delete", "rerate"


def requests_for(range_requests: DataFrame, action: str) -> DataFrame:
    return range_requests.where(F.col("action") == action)


def _req(requests: DataFrame) -> DataFrame:
    return sized_broadcast(requests.select(
        F.col("request_id").alias("_r_request_id"), F.col("client_id").alias("_r_client_id"),
        F.col("begin_date").alias("_r_begin"), F.col("end_date").alias("_r_end")))


def _in_range(date_col: str = "call_date") -> Column:
    return ((F.col("client_id") == F.col("_r_client_id"))
            & (F.col(date_col) >= F.col("_r_begin")) & (F.col(date_col) < F.col("_r_end")))


def matching_requests(df: DataFrame, requests: DataFrame, date_col: str = "call_date") -> DataFrame:
    """Rows of ``df`` paired with each request that selects them; adds
    ``request_id``."""
    r = _req(requests)
    return (df.join(r, _in_range(date_col), "inner")
              .withColumnRenamed("_r_request_id", "request_id")
              .drop("_r_client_id", "_r_begin", "_r_end"))


def inside_ranges(df: DataFrame, requests: DataFrame, date_col: str = "call_date") -> DataFrame:
    """Rows selected by at least one request."""
    return df.join(_req(requests), _in_range(date_col), "left_semi")


def outside_ranges(df: DataFrame, requests: DataFrame, date_col: str = "call_date") -> DataFrame:
    """Rows selected by no request."""
    return df.join(_req(requests), _in_range(date_col), "left_anti")


def ticket_range_scan(calls: DataFrame, requests: DataFrame) -> DataFrame:
    """(request_id, call_key, message) for every stored call a request selects."""
    return matching_requests(calls.select("call_key", "message", "client_id", "call_date"),
                             requests).select("request_id", "call_key", "message")


def client_range_totals(rollup: DataFrame, requests: DataFrame) -> DataFrame:
    """Per request: sums of duration, exact cost and quantity of the rows it
    selects; 0, 0 and 0 when it selects nothing."""
    hits = (matching_requests(rollup.select("client_id", "call_date", "duration", "cost", "quantity"),
                              requests)
            .groupBy("request_id")
            .agg(F.sum("duration").alias("_d"), F.sum("cost").alias("_c"), F.sum("quantity").alias("_q")))
    return (requests.select("request_id", "client_id")
            .join(hits, "request_id", "left")
            .select("request_id", "client_id",
                    F.coalesce(F.col("_d"), F.lit(0)).cast("long").alias("duration"),
                    F.coalesce(F.col("_c"), F.lit(0)).cast(COST_TYPE).alias("cost"),
                    F.coalesce(F.col("_q"), F.lit(0)).cast("long").alias("quantity")))
