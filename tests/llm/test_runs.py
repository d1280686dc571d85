"""Periodic runs against a brute-force search, on made-up words."""

import random

import numpy as np

from tolltally.llm.periodic_runs import SquareCatcher, periodic_runs


def runs_by_comparing_all(words, least):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            if end - start >= period and end - start + period >= least:
                found.setdefault((start, end + period), period)
            start = max(end, start + 1)
    return sorted(((s, e - s, p) for (s, e), p in found.items()), key=lambda run: (run[0], run[2]))


def repetitive_words(rng):
    words = [rng.randrange(rng.choice([1, 2, 3, 30])) for _ in range(rng.randint(0, 150))]
    for _ in range(rng.randint(0, 3)):
        start, period = rng.randrange(len(words) + 1), rng.randint(1, 40)
        for i in range(start + period, min(len(words), start + period * rng.randint(2, 5))):
            words[i] = words[i - period]
    return words


def test_runs_are_those_of_a_search_of_all_periods_however_words_arrive():
    rng = random.Random(11)
    for _ in range(400):
        words, least = repetitive_words(rng), rng.choice([2, 3, 7, 12, 12, 30])
        expected = runs_by_comparing_all(words, least)
        whole = SquareCatcher(least)
        whole.append(np.array(words, np.int64))
        assert whole.runs() == expected
        pieces, at = SquareCatcher(least), 0
        while at < len(words):
            width = rng.choice([1, 1, 2, 5, 40])
            pieces.append(np.array(words[at:at + width], np.int64))
            at += width
        assert pieces.runs() == expected


def test_a_long_text_of_one_repeated_word_is_one_run():
    catcher = SquareCatcher()
    catcher.append(np.array([5] * 100_000 + [1] + [5] * 3))
    assert catcher.runs() == [(0, 100_000, 1)]


def test_texts_lose_all_but_the_first_period(spark):
    texts = {1: "x " + "a b c\n" * 5 + "a y", 2: None, 3: "", 4: " \t ", 5: "a b a b a b", 6: "z" * 100_000, 7: "n o " * 12}
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in texts.items()] + [(None, "one two", 0, "x"), (5, "a b a b a b", 0, "x")],
                                 "doc_id long, text string, runs int, collapsed string")
    found = sorted((r.doc_id or 0, [tuple(x) for x in r.runs], r.collapsed) for r in periodic_runs(docs).collect())
    assert found == [(0, [], "one two"), (1, [(1, 16, 3)], "x a b c y"), (2, [], ""), (3, [], ""), (4, [], ""), (5, [], "a b a b a b"),
                     (5, [], "a b a b a b"), (6, [], "z" * 100_000), (7, [(0, 12, 1)], "n o")]
    assert periodic_runs(docs.limit(0)).count() == 0
