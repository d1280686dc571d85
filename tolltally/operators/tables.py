"""Keyed tables on Parquet: insert-or-replace, lookup, existence and range
delete, for any declared table.

A keyed table is a Parquet folder with declared key columns and an order
column that says which write is later. Writes merge by key with the last
non-NULL write winning per column. Day-partitioned tables delete a client's
day range by rewriting only the touched day partitions.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tolltally.operators.ranges import inside_ranges, outside_ranges
from tolltally.session import checkpoint_root, remove_made, staged
from tolltally.sources.sinks import write_by_day, write_partitioned

log = logging.getLogger(__name__)


def last_write_wins(writes: DataFrame, keys: Sequence[str], order: Column | str,
                    columns: Sequence[str] | None = None) -> DataFrame:
    """Merge writes by key: each column takes the value of the latest write
    (highest ``order``) that set it to non-NULL.

    ``max_by`` aggregates partially on the map side, so a key written very
    often costs one row per map task in the shuffle.
    """
    order_col = F.col(order) if isinstance(order, str) else order
    w = writes.withColumn("_order", order_col)
    cols = [c for c in (columns or writes.columns) if c not in keys and c != "_order"]
    aggs = [F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col("_order"))).alias(c) for c in cols]
    return w.groupBy(*keys).agg(*aggs)


def keyed_upsert(existing: DataFrame | None, writes: DataFrame, keys: Sequence[str],
                 order: str) -> DataFrame:
    """Insert or replace by key. ``existing`` rows keep their ``order``
    values, so a write wins over them only when it is later."""
    allw = writes if existing is None else existing.unionByName(writes, allowMissingColumns=True)
    return last_write_wins(allw, keys, order)


def keyed_lookup(keys: DataFrame, table: DataFrame, on: Sequence[str] | str) -> DataFrame:
    """Left join of wanted keys to the table with a ``found`` flag; a miss
    is a row with ``found`` false, never an error."""
    on = [on] if isinstance(on, str) else list(on)
    t = table.withColumn("_found", F.lit(True))
    return (keys.join(t, on, "left")
                .withColumn("found", F.coalesce(F.col("_found"), F.lit(False))).drop("_found"))


def key_exists(keys: DataFrame, table: DataFrame, on: Sequence[str] | str) -> DataFrame:
    """The wanted keys that the table holds."""
    return keys.join(table.select(*([on] if isinstance(on, str) else on)).distinct(), on, "left_semi")


BUCKET = "key_bucket"


@dataclass(frozen=True)
class KeyedTable:
    """A declared keyed table stored as Parquet at ``path``.

    ``order`` names the column that orders writes. A table without a day
    partition is split into ``buckets`` folders by a hash of its key, so an
    upsert reads and rewrites only the buckets its writes touch; a table
    partitioned by day (``partition_by``) is rewritten whole, since a key's
    row may move between days.
    """
    path: str
    schema: T.StructType
    keys: tuple[str, ...]
    order: str
    partition_by: tuple[str, ...] = ()
    buckets: int = 16

    @property
    def bucketed(self) -> bool:
        return not self.partition_by and self.buckets > 0

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(*[F.col(k) for k in self.keys]), F.lit(self.buckets)).cast("int")

    def _stored_schema(self) -> T.StructType:
        if self.bucketed:
            return T.StructType(self.schema.fields + [T.StructField(BUCKET, T.IntegerType())])
        return self.schema

    def create_if_missing(self, spark: SparkSession) -> None:
        """Create the table empty when no folder is there yet."""
        try:
            spark.read.schema(self._stored_schema()).parquet(self.path).limit(0).collect()
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            w = spark.createDataFrame([], self.schema).write.mode("ignore")
            if self.partition_by:
                w = w.partitionBy(*self.partition_by)
            w.parquet(self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(self._stored_schema()).parquet(self.path).select(*self.schema.fieldNames())

    def upsert(self, spark: SparkSession, writes: DataFrame) -> DataFrame:
        """Merge writes into the table and store the result.

        The merged rows are staged (written once) before they replace the files they
        were read from. Returns the stored table.
        """
        checkpoint_root(spark)
        self.create_if_missing(spark)
        cols = self.schema.fieldNames()
        writes = writes.select(*cols)
        stored = spark.read.schema(self._stored_schema()).parquet(self.path)
        if not self.bucketed:
            merged = keyed_upsert(stored.select(*cols), writes, self.keys, self.order)
            merged = merged.select(*cols).transform(staged)
            w = merged.write.mode("overwrite").option("partitionOverwriteMode", "static")
            if self.partition_by:
                w = w.partitionBy(*self.partition_by)
            w.parquet(self.path)
            return self.read(spark)
        writes = writes.withColumn(BUCKET, self._bucket())
        touched = [r[0] for r in writes.select(BUCKET).distinct().collect()]
        existing = stored.where(F.col(BUCKET).isin(touched)).select(*cols, BUCKET)
        merged = keyed_upsert(existing, writes, self.keys, self.order)
        merged = merged.withColumn(BUCKET, self._bucket()).select(*cols, BUCKET).transform(staged)
        # a rebalance splits buckets that have outgrown one task
        (merged.hint("rebalance", BUCKET).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
               .partitionBy(BUCKET).parquet(self.path))
        return self.read(spark)

    def lookup(self, spark: SparkSession, keys: DataFrame) -> DataFrame:
        return keyed_lookup(keys, self.read(spark), list(self.keys))

    def exists(self, spark: SparkSession, keys: DataFrame) -> DataFrame:
        return key_exists(keys, self.read(spark), list(self.keys))

    def delete_ranges(self, spark: SparkSession, requests: DataFrame, date_col: str = "call_date") -> int:
        return delete_ranges(spark, self.path, self.schema, requests, date_col)


def delete_ranges(spark: SparkSession, path: str, schema: T.StructType, requests: DataFrame,
                  date_col: str = "call_date") -> int:
    """Delete rows of a day-partitioned table selected by any request.

    Returns and logs the number of deleted rows.
    """
    return replace_ranges(spark, path, schema, requests, None, date_col)


def replace_ranges(spark: SparkSession, path: str, schema: T.StructType, requests: DataFrame, fresh: DataFrame | None,
                   date_col: str = "call_date", merge: Callable[[DataFrame], DataFrame] | None = None) -> int:
    """Delete the rows of a day-partitioned table that any request selects and
    put the rows ``fresh`` into the same days, in one write.

    There is no moment at which the old rows are gone and the new ones not
    there yet, so a job that fails can be run again. ``merge`` combines the rows
    of the touched days, kept and fresh, such as by summing totals.

    Only day partitions with a deleted or a fresh row are read back and
    rewritten (the day list is small: at most one entry per calendar day). A day
    left empty is dropped if this process made the table, else overwritten
    with no rows. Returns and logs the number of deleted rows.
    """
    checkpoint_root(spark)
    table = spark.read.schema(schema).parquet(path)
    hit = inside_ranges(table.select("client_id", date_col), requests, date_col).select(date_col, F.lit(1).alias("n"))
    if fresh is not None:
        hit = hit.unionByName(fresh.select(date_col, F.lit(0).alias("n")))
    per_day = hit.groupBy(date_col).agg(F.sum("n").alias("n")).collect()
    deleted = sum(int(r.n) for r in per_day)
    log.info("deleting %d rows from %s", deleted, path)
    if not per_day:
        return 0
    days = [r[0] for r in per_day]
    kept = outside_ranges(table.where(F.col(date_col).isin(days)), requests, date_col).select(*schema.fieldNames())
    if fresh is not None:
        kept = kept.unionByName(fresh.select(*schema.fieldNames()))
    kept = (merge(kept) if merge else kept).select(*schema.fieldNames())
    only_deletes = fresh is None and merge is None
    if not only_deletes:
        kept = staged(kept)
    kept_days = {r[0] for r in kept.select(date_col).distinct().collect()}
    if only_deletes:
        # Read by day, so still in few files a day. Days are replaced once their new files are complete,
        # so the rows can be read from the days that they replace.
        write_partitioned(kept, path, [date_col], "overwrite")
    else:
        write_by_day(kept, path, date_col)
    emptied = [day for day in days if day not in kept_days]
    # the last day of a table stays as an empty file, which keeps its columns
    droppable = bool(emptied) and (bool(kept_days) or not table.where(~F.col(date_col).isin(days)).isEmpty())
    empty = spark.createDataFrame([], T.StructType([f for f in schema.fields if f.name != date_col]))
    for day in emptied:
        partition = f"{date_col}={day.isoformat()}"
        if not (droppable and remove_made(spark, path, partition)):
            empty.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{partition}")
    return deleted
