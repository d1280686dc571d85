"""The raw archive: one row per distinct message text.

Each text is stored once with the lowest seq that carried it. Texts are
compared byte for byte; NULL is never archived, and the bulk variant also
skips empty text. A grouped ``min_by`` aggregates partially on the map side,
so a text repeated very often (a heartbeat, say) collapses before the
shuffle. Appending a batch adds the texts that are new, or that now arrive
with a lower seq; reading resolves the lowest seq per text, so any split
into batches and any batch order give the same archive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _lowest(ts_col: str) -> list:
    """The lowest seq and its time. Both aggregation buffers are fixed-width,
    so Spark runs them as a hash aggregate rather than a sort-based one."""
    return [F.min("seq").alias("seq"), F.min_by(F.col(ts_col), F.col("seq")).alias(ts_col)]


def archive_rows(messages: DataFrame, skip_empty: bool = False, value_col: str = "value",
                 ts_col: str = "ingest_ts") -> DataFrame:
    """(value, seq, ts) per distinct non-NULL value, from its lowest seq."""
    m = messages.where(F.col(value_col).isNotNull())
    if skip_empty:
        m = m.where(F.length(F.col(value_col)) > 0)
    return m.groupBy(value_col).agg(*_lowest(ts_col))


def archive_delta(batch: DataFrame, archived: DataFrame | None, value_col: str = "value") -> DataFrame:
    """Rows of an aggregated batch to append: texts not archived yet, or
    archived with a higher seq."""
    if archived is None:
        return batch
    a = archived.groupBy(value_col).agg(F.min("seq").alias("_old"))
    return (batch.join(a, value_col, "left")
                 .where(F.col("_old").isNull() | (F.col("seq") < F.col("_old")))
                 .drop("_old"))


def read_archive(appended: DataFrame, value_col: str = "value", ts_col: str = "ingest_ts") -> DataFrame:
    """The archive as stored: the lowest seq per text."""
    return appended.groupBy(value_col).agg(*_lowest(ts_col))
