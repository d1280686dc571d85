"""Separate new calls from calls already stored or delivered earlier.

A call's identity is its ``call_key``; the lowest ``seq`` holding a key is
the call, every later one is a repeat. The lowest seq per key comes from a
grouped ``min`` with a map-side partial step, so a key delivered millions of
times costs one row per map task in the shuffle. Labelling rows then joins
back on the key. The lowest seqs are a written table by then, so both sides of
that join come straight from a shuffle, and adaptive execution can split a hot
key's partition across tasks. Rows without a key never enter the join, so the many
failed messages with a NULL key cannot pile into one partition.

Where each seq has one row, only keys and seqs are shuffled: they give the seqs
of the repeats, which are few, and these are then looked up from the wide rows.

A micro-batch moves its rows once: to the call's day, of which each part holds
all deliveries of its calls. Copies of a delivery and repeats are found there.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tolltally.operators.rating import call_key
from tolltally.schemas import CALL_ALREADY_EXISTS, STATUS_UNREADABLE
from tolltally.session import stage

NEW = "new"
CALL = "call"
#: So many seqs are sent to all tasks; more are joined by a shuffle.
BROADCAST_SEQS = 4_000_000
#: The calls of a day are dealt to so many parts.
DAY_PARTS = 32


def first_seq_per_key(keyed: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """(call_key, first_seq): the lowest seq of each key, history included."""
    keys = keyed.select("call_key", "seq")
    if history is not None:
        keys = keys.unionByName(history.select("call_key", "seq"))
    return keys.groupBy("call_key").agg(F.min("seq").alias("first_seq"))


def history_dedup(keyed: DataFrame, history: DataFrame | None = None, split_hot_keys: bool = True) -> DataFrame:
    """Label each keyed row: ``is_new`` for the lowest seq of its key.

    ``history`` holds (call_key, seq) of calls stored before; a key found
    there with a lower seq makes every row of the batch a repeat.
    ``split_hot_keys`` writes the lowest seqs to a table first; without it,
    all rows of a key go to one task, which suits small batches.
    Output: the input columns plus ``first_seq`` and ``is_new``.
    """
    firsts = first_seq_per_key(keyed, history)
    if split_hot_keys:
        firsts = stage(firsts, "first-seqs")
    return (keyed.join(firsts, "call_key", "inner")
                 .withColumn("is_new", F.col("seq") == F.col("first_seq")))


def repeated_seqs(keyed: DataFrame, history: DataFrame | None = None, split_hot_keys: bool = True) -> DataFrame:
    """The seqs (``seq``) of keyed rows whose key a lower seq holds, history included, as a written table."""
    keys = keyed.select("call_key", "seq")
    seen = keys if history is None else keys.unionByName(history.select("call_key", "seq"))
    repeated = (seen.groupBy("call_key").agg(F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"))
                .where("first_seq <> last_seq").select("call_key", "first_seq"))
    if split_hot_keys:
        repeated = stage(repeated, "repeated-keys")
    return stage(keys.join(repeated, "call_key").where("seq <> first_seq").select("seq").distinct(), "repeated-seqs")


def few_seqs(seqs: DataFrame) -> tuple[DataFrame, bool]:
    """A written table of seqs in the form to join it, and whether that spares a shuffle of the other side."""
    few = seqs.count() <= BROADCAST_SEQS
    return (F.broadcast(seqs) if few else seqs), few


def first_of_each(rows: DataFrame, key: str, order: Column, columns: Sequence[str]) -> DataFrame:
    """``key`` and ``columns`` of the first row by ``order`` for each key of a written table.

    Only hashes of the keys are shuffled, and the rows of those that repeat.
    Where very many repeat, all rows are.
    """
    def first(some: DataFrame) -> DataFrame:
        one = some.groupBy(key).agg(F.min_by(F.struct(*columns), order).alias("_first"))
        return one.select(key, *[F.col(f"_first.{c}").alias(c) for c in columns])

    key_hash = F.xxhash64(key)
    repeated = stage(rows.groupBy(key_hash.alias("_hash")).count().where("count > 1").select("_hash"), "repeated-hashes")
    hashes, few = few_seqs(repeated)
    if not few:
        return first(rows)
    is_repeated = key_hash == F.col("_hash")
    single = rows.join(hashes, is_repeated, "left_anti").select(key, *columns)
    return single.unionByName(first(rows.join(hashes, is_repeated, "left_semi")))


def classify_unique(rated: DataFrame, history: DataFrame | None, carry: Sequence[str], split_hot_keys: bool) -> DataFrame:
    """:func:`classify` with the history check for one row per seq."""
    keyed = rated.where(F.col("call_key").isNotNull())
    repeats, few = few_seqs(repeated_seqs(keyed, history, split_hot_keys))
    labeled = rated.select("seq", "call_key", "reason", *carry).join(repeats.withColumn("is_repeat", F.lit(True)), "seq", "left")
    outcome = (F.when(F.col("call_key").isNull(), F.col("reason"))
               .when(F.col("is_repeat"), F.lit(CALL_ALREADY_EXISTS)).otherwise(F.lit(NEW)))
    labeled = labeled.withColumn("outcome", outcome).drop("is_repeat")
    return labeled if few else stage(labeled, "classified")


def label_deliveries(rated: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """Each delivery once, in one shuffle, with ``is_repeat``: whether a lower
    seq holds its call key, and ``is_stored``: whether ``history`` has the key.

    ``rated`` has the call columns, ``rate_reason``, ``ingest_ts`` and
    ``message``; equal rows are copies of a delivery. ``history`` holds
    (call_key, seq, call_date) of calls stored before.
    """
    part = F.when(F.col("call_key").isNull(), F.xxhash64("seq")).otherwise(F.pmod(F.xxhash64("call_key"), F.lit(DAY_PARTS)))
    columns = rated.columns
    # the parts of a key are columns too, so it is put together again after the shuffle
    rows = rated.withColumns({"part": part, "old_key": F.lit(None).cast("string")}).drop("call_key")
    if history is not None:
        old = history.select("seq", "call_date", part.alias("part"), F.col("call_key").alias("old_key"))
        rows = rows.unionByName(old, allowMissingColumns=True)
    rows = rows.repartition("call_date", "part")
    rows = rows.withColumn("call_key", F.coalesce("old_key", F.when(F.col("rate_reason").isNull(), call_key(rows))))
    same_call = Window.partitionBy("call_date", "part", "call_key")
    in_order = same_call.orderBy("seq", "old_key", "ingest_ts", "message")
    delivery = F.struct("seq", "old_key", "ingest_ts", "message")
    labels = {"is_copy": F.lag(delivery).over(in_order).eqNullSafe(delivery),
              "first_seq": F.first("seq").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))}
    if history is not None:
        labels["stored_key"] = F.max("old_key").over(same_call)
    is_stored = F.col("stored_key").isNotNull() if history is not None else F.lit(False)
    return (rows.withColumns(labels).where(F.col("old_key").isNull() & ~F.col("is_copy"))
            .select(*columns, (F.col("call_key").isNotNull() & (F.col("seq") > F.col("first_seq"))).alias("is_repeat"),
                    is_stored.alias("is_stored")))


def classify(rated: DataFrame, check_history: bool = True,
             history: DataFrame | None = None, carry: Sequence[str] = (),
             unique: bool = False, split_hot_keys: bool = True) -> DataFrame:
    """One row per seq with its outcome.

    ``rated`` comes from :func:`tolltally.operators.rating.rate_messages`
    and may hold redelivered copies of a seq. ``outcome`` is the rating
    failure, else 'Call already exists' for a repeat (when checking
    history), else 'new' ('call' without the history check). ``carry``
    names extra columns to keep. With ``unique`` the caller promises one
    row per seq already: the final per-seq deduplication is skipped, and with
    the history check so is the column ``first_seq``. ``rated`` should then be
    a written table, as it is read more than once.
    ``split_hot_keys`` is that of :func:`history_dedup`.
    """
    if unique and check_history:
        return classify_unique(rated, history, carry, split_hot_keys)
    cols = ["seq", "call_key", "reason", *carry]
    calls = rated.where(F.col("call_key").isNotNull()).select(*cols)
    fails = rated.where(F.col("call_key").isNull()).select(*cols)
    if check_history:
        labeled = history_dedup(calls, history, split_hot_keys)
        outcome = F.when(F.col("is_new"), F.lit(NEW)).otherwise(F.lit(CALL_ALREADY_EXISTS))
        calls = labeled.withColumn("outcome", outcome).drop("is_new")
    else:
        calls = calls.withColumn("outcome", F.lit(CALL)).withColumn("first_seq", F.lit(None).cast("long"))
    fails = (fails.withColumn("outcome", F.col("reason"))
                  .withColumn("first_seq", F.lit(None).cast("long")))
    both = calls.unionByName(fails)
    return both if unique else both.dropDuplicates(["seq"])


def billing_reason(classified: DataFrame) -> DataFrame:
    """The stored reason of a classified row.

    Rating failures and repeats keep their outcome text; a stored call with
    an unreadable (NULL) status gets 'Failled to get Call status'; other
    stored calls have no reason. Needs ``status_id`` carried.
    """
    reason = (F.when(F.col("outcome").isin(NEW, CALL),
                     F.when(F.col("status_id").isNull(), F.lit(STATUS_UNREADABLE)))
               .otherwise(F.col("outcome")))
    key = F.when(F.col("outcome").isin(NEW, CALL, CALL_ALREADY_EXISTS), F.col("call_key"))
    return classified.withColumn("reason", reason).withColumn("call_key", key)
