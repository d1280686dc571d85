"""The cache table: the latest JSON document per cache key from the feed.

A cache message is ``CACHE:<key>;<json>``, split at the first ';' (the
document may hold more). Later messages (higher seq) replace earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tolltally.operators.rating import sized_broadcast
from tolltally.operators.routing import route_cache
from tolltally.operators.tables import KeyedTable
from tolltally.schemas import CACHE_TAG

CACHE_SCHEMA = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("json", T.StringType()),
    T.StructField("seq", T.LongType()),
])


def cache_table(path: str) -> KeyedTable:
    """The cache table at ``path``: latest document per key, later seq wins."""
    return KeyedTable(path, CACHE_SCHEMA, ("key",), "seq")


def cache_entries(messages: DataFrame) -> DataFrame:
    """(key, json, seq) of every cache message that has a ';' after the tag."""
    body = F.expr(f"substring(value, {len(CACHE_TAG) + 1})")
    return (route_cache(messages)
            .withColumn("_body", body).withColumn("_pos", F.instr(F.col("_body"), ";"))
            .where(F.col("_pos") > 0)
            .select(F.expr("substring(_body, 1, _pos - 1)").alias("key"),
                    F.expr("substring(_body, _pos + 1)").alias("json"), "seq"))


def cache_upsert(entries: DataFrame) -> DataFrame:
    """One row per key with the json and seq of its highest-seq entry.

    Partial aggregation collapses a hot key on the map side.
    """
    return (entries.groupBy("key")
            .agg(F.max_by(F.struct("json", "seq"), F.col("seq")).alias("_v"))
            .select("key", "_v.json", "_v.seq"))


def merge_cache(stored: DataFrame, entries: DataFrame) -> DataFrame:
    """Stored documents replaced by newer entries; order of merges is free."""
    return cache_upsert(stored.select("key", "json", "seq").unionByName(entries.select("key", "json", "seq")))


def center_lookup(centers: DataFrame, cache: DataFrame, key_prefix: str = "center:") -> DataFrame:
    """Per center: the cache document stored under ``center:<id>``.

    Columns: collect_center_id, lookup_key, found, json. The cache is first
    cut to the wanted keys by a semi join against the (small) centers keys,
    so only matching documents take part in the final join.
    """
    wanted = centers.select("collect_center_id",
                            F.concat(F.lit(key_prefix), F.col("collect_center_id").cast("string"))
                            .alias("lookup_key"))
    hits = cache.select(F.col("key").alias("lookup_key"), "json").join(
        sized_broadcast(wanted.select("lookup_key")), "lookup_key", "left_semi")
    return (wanted.join(hits.withColumn("_hit", F.lit(True)), "lookup_key", "left")
            .select("collect_center_id", "lookup_key",
                    F.coalesce(F.col("_hit"), F.lit(False)).alias("found"), "json"))
