"""Formatted conversations, read back and held against walks through made-up reply trees."""

import random

import pytest
from pyspark.sql import functions as F

from tolltally.llm.reply_trees import format_reply_trees, formatted_text, learned_text, read_turns, replies_in_order

#: Made up of the marks of the format, whole and in pieces.
PIECES = ["### ", "#", "##", " ", ": ", ":", "</turn>\n", "</turn>", "<", "\\", "\n", "$1", "assistant", "é漢", "### user: "]
MESSAGE = "tree long, message long, parent long, role string, text string, score double"


def read(formatted):
    rows = formatted.select("tree", "branch", "score", "n_turns", read_turns(formatted_text(F.col("segments"))).alias("turns"),
                            learned_text(F.col("segments")).alias("learned")).collect()
    return {(r.tree, r.branch): (r.score, [tuple(t) for t in r.turns], r.learned, r.n_turns) for r in rows}


def branches(messages):
    """All paths from a leaf to its root, ranked, by walking up message by message."""
    known = {(m[0], m[1]): m for m in messages}
    parents = {(m[0], m[2]) for m in messages}
    found = {}
    for key in known.keys() - parents:
        path, at = [], key
        while at in known:
            path.insert(0, known[at])
            at = known[at][0], known[at][2]
        found.setdefault(key[0], []).append((-sum(m[5] or 0 for m in path), key[1], path))
    return {(tree, n + 1): (-score, [(m[3] or "", m[4] or "") for m in path], "".join(m[4] or "" for m in path if m[3] == "assistant"), len(path))
            for tree, paths in found.items() for n, (score, _, path) in enumerate(sorted(paths, key=lambda p: p[:2]))}


def test_every_branch_is_ranked_formatted_and_read_back(spark):
    rng = random.Random(13)
    text = lambda: rng.choice([None, "", "".join(rng.choices(PIECES, k=rng.randint(1, 9)))])
    messages = [(tree, i, rng.choice([None, 999, rng.randrange(i)]) if i and rng.random() < 0.2 else (i - 1 if i else None),
                 rng.choice(["user", "assistant", "assistant", None, text()]), text(), rng.choice([None, 0.5, 1.0, -2.0]))
                for tree in range(12) for i in range(rng.randint(1, 40))]
    rows = spark.createDataFrame(messages + messages[:5], MESSAGE).withColumn("node", F.lit(1)).withColumn("leaf", F.lit("x"))
    expected = branches(messages)
    assert read(format_reply_trees(rows)) == expected
    assert read(format_reply_trees(rows, best=1)) == {k: v for k, v in expected.items() if k[1] == 1}


def test_turns_in_order_are_one_conversation(spark):
    turns = [(1, 2, "assistant", "late"), (1, 0, "user", "a"), (1, 1, "assistant", None), (1, 0, "user", "a"), (2, None, None, "x" * 200_000)]
    found = read(format_reply_trees(replies_in_order(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))))
    assert found == {(1, 1): (0.0, [("user", "a"), ("user", "a"), ("assistant", ""), ("assistant", "late")], "late", 4),
                     (2, 1): (0.0, [("", "x" * 200_000)], "", 1)}


def test_no_messages_and_messages_in_a_circle(spark):
    circle = [(1, 1, 3, "user", "a", 0.0), (1, 2, 1, "user", "b", 0.0), (1, 3, 2, "user", "c", 0.0), (1, 4, 3, "user", "d", 0.0)]
    rows = spark.createDataFrame(circle, MESSAGE)
    assert format_reply_trees(rows.limit(0)).count() == 0
    with pytest.raises(ValueError, match="circle"):
        format_reply_trees(rows)
