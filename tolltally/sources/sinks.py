"""Batch sinks and small literal inputs."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession


def literal_table(spark: SparkSession, values: Iterable[str]) -> DataFrame:
    """A one-column table (``value STRING``) made from a list of strings."""
    return spark.createDataFrame([(v,) for v in values], "value string")


def csv_sink(df: DataFrame, path: str, sep: str = ";",
             date_format: str = "yyyy-MM-dd") -> None:
    """Write ``df`` as headerless CSV; a second run replaces the first."""
    (df.write.mode("overwrite")
       .option("sep", sep).option("header", "false")
       .option("dateFormat", date_format)
       .csv(path))


def write_partitioned(df: DataFrame, path: str, partition_by: list[str] | tuple = (),
                      mode: str = "append") -> None:
    """Write Parquet, optionally partitioned. With ``mode='overwrite'`` and
    dynamic partition overwrite only the partitions present in ``df`` are
    replaced."""
    w = df.write.mode(mode).option("partitionOverwriteMode", "dynamic").option("compression", "zstd")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def write_by_day(df: DataFrame, path: str, day_col: str = "call_date", mode: str = "overwrite",
                 finish: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> None:
    """Write a table partitioned by day, replacing only the days present.

    A ``rebalance`` by day before the write lets adaptive execution give
    each day about one file: a large day is split across tasks and small
    days are merged, instead of every task writing a small file per day.
    ``finish`` adds columns that follow from the others, after the rows have
    been moved, so that these columns need not be.
    """
    write_partitioned(finish(df.hint("rebalance", day_col)), path, [day_col], mode)
