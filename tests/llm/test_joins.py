"""Line dedup, n-gram join, URL rules and archives against brute force, on small made-up rows."""

import hashlib
import random
import re

import numpy as np
import pytest

from tolltally.llm import line_dedup, url_rules
from tolltally.llm.line_dedup import dedup_lines
from tolltally.llm.ngram_join import ngram_components
from tolltally.llm.url_rules import judge_urls
from tolltally.llm.warc import read_warc, write_warc

WORDS = [f"w{i}" for i in range(60)]


@pytest.fixture(scope="module")
def texts():
    """Texts of up to three lines, many of them edited copies of another."""
    rng, lines = random.Random(4), []
    for _ in range(150):
        line = list(rng.choice(lines)) if lines and rng.random() < 0.6 else rng.choices(WORDS, k=rng.randint(3, 30))
        if rng.random() < 0.5:
            line[rng.randrange(len(line))] = rng.choice(WORDS)
        lines.append(line)
    return [None, "", " "] + ["\n".join(" ".join(x) for x in lines[i:i + 3]) for i in range(0, 150, 3)] + ["w1 w2", "w1 w2"]


def alike(a, b, percent):
    return len(a & b) * 100 >= len(a | b) * percent


@pytest.mark.parametrize("reach", [None, 1])
def test_lines_that_match_an_earlier_one_go(spark, texts, monkeypatch, reach):
    if reach:  # lines are held against few others at first, and all words are dealt to several tasks
        for name in ("EARLIEST", "BEFORE", "FOLLOWED", "HOT_LEVEL"):
            monkeypatch.setattr(line_dedup, name, reach)
    docs = spark.createDataFrame([(i, t, "x", 1, 7) for i, t in enumerate(texts)], "doc_id long, text string, removed string, id int, removed_lines int")
    found = {r.doc_id: r.text for r in dedup_lines(docs, percent=80).collect()}
    earlier = []
    for i, text in enumerate(texts):
        kept = []
        for line in (text or "").split("\n"):
            words, long = set(line.split()), len(line.split()) >= 5
            if not long or not any(alike(words, e, 80) for e in earlier):
                kept.append(line)
            if long:
                earlier.append(words)
        assert found[i] == (None if text is None else "\n".join(kept))
    assert dedup_lines(docs.limit(0)).count() == 0


@pytest.mark.parametrize("percent", [80, 67, 50])
@pytest.mark.parametrize("least_level", [0, 8])
def test_similar_lines_meet_and_few_others_do(percent, least_level):
    """With ``least_level`` 8 every word is frequent."""
    rng, lines = random.Random(percent), []
    for _ in range(400):
        line = rng.sample(range(300), rng.randint(5, 30))
        if lines and rng.random() < 0.5:  # a copy with words left out and others put in
            line = [w for w in rng.choice(lines) if rng.random() < 0.9] + line[:rng.randint(0, 3)]
        lines.append(line)
    sets = line_dedup.line_sets(["\n".join(" ".join(f"w{w}" for w in line) for line in lines)], 1)
    levels = np.random.default_rng(1).integers(least_level, 12, 1 << line_dedup.SLOT_BITS).astype(np.uint8)
    levels[levels == 0] = 1
    of, keys, place, before, _ = line_dedup.index_keys(sets, levels, percent)
    rows = {"set": sets.hashes()[of], "size": sets.size[of], "bits": sets.parity()[of], "place": place, "before": before}
    a, b = np.nonzero(np.triu(keys[:, None] == keys[None, :], 1))
    hit = line_dedup.may_match(rows, a, b, percent)
    met, passed = set(zip(of[a], of[b])), set(zip(of[a[hit]], of[b[hit]]))
    words = [set(lines[i]) for i in sets.line]
    similar = {(i, j) for j in range(len(words)) for i in range(j) if words[i] != words[j] and alike(words[i], words[j], percent)}
    assert similar and similar <= {(min(p), max(p)) for p in passed}
    if percent >= 67 and least_level == 8:
        assert len(met) < 4000  # of 79,800 pairs


def test_lines_four_fifths_the_same_go_unless_told_otherwise(spark):
    line = " ".join(WORDS[:20])
    docs = spark.createDataFrame([(1, line), (2, line.replace("w7 ", "x ").replace("w9 ", "y ")), (3, " ".join(WORDS[5:25]))],
                                 "doc_id long, text string")
    assert {r.doc_id: r.removed_lines for r in dedup_lines(docs).collect()} == {1: 0, 2: 1, 3: 0}


def test_long_lines_of_few_different_words_are_compared(spark):
    docs = spark.createDataFrame([(1, "no yes " * 40), (2, "no yes " * 40), (3, "no yes no"), (4, "no yes no")], "doc_id long, text string")
    assert {r.doc_id: r.removed_lines for r in dedup_lines(docs).collect()} == {1: 0, 2: 1, 3: 0, 4: 0}


def test_components_of_similar_ngram_sets(spark, texts):
    copies = texts + texts[10:20]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(copies)], "doc_id long, text string, node int")
    found = {r.doc_id: r for r in ngram_components(docs, size=2, percent=80).collect()}
    sets = [{tuple(w[i:i + 2]) for i in range(max(1, len(w) - 1))} if (w := (t or "").split()) else set() for t in copies]
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and alike(a, sets[j], 80):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    assert [(found[i].n_shingles, found[i].component_id) for i in range(len(sets))] == [(len(s), g) for s, g in zip(sets, group)]


def test_the_longest_rule_decides(spark):
    urls = {"http://a.com/x": ("com/", "block"), "HTTPS://WWW.A.com/En/?q#f": ("com/", "block"), "http://b.a.com/en/x": ("a.com/en", "allow"),
            "http://a.com": (None, "allow"), "ftp://xa.org/": (None, "allow"), "a.com/": (None, "allow"), None: (None, "allow"), "": (None, "allow")}
    rules = spark.createDataFrame([("com/", "block"), ("a.com/en", "allow"), (None, "block")], "rule string, verdict string")
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)] + [(0, "http://a.com/x", "x")], "page_id long, url string, rule string")
    found = judge_urls(pages, rules).collect()
    assert len(found) == len(urls) + 1
    assert all((r.rule, r.verdict) == list(urls.values())[r.page_id] for r in found)


def longest_rule(url, rules):
    """The rule and verdict for a URL, every rule tried in turn."""
    parts = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (parts[1].lower(), parts[2]) if parts else ("", "")
    fits = [(len(rule), len(domain), verdict == "block", rule, verdict) for rule, verdict in rules
            for domain, slash, rest in [rule.partition("/")] if ("." + host).endswith("." + domain) and path.startswith(slash + rest)]
    return max(fits)[3:] if fits else (None, "allow")


@pytest.mark.parametrize("digits", [8, 1])
def test_rules_equal_those_of_a_search_through_all(spark, monkeypatch, digits):
    """With prefixes of one digit most expressions meet rules of other hosts."""
    monkeypatch.setattr(url_rules, "PREFIX_DIGITS", digits)
    rng = random.Random(7)

    def address():
        return ".".join(rng.choices("abc", k=rng.randint(1, 3))), "".join("/" + x for x in rng.choices(["d", "e", "de", ""], k=rng.randint(0, 3)))

    rules = sorted({"".join(address()): rng.choice(["allow", "block"]) for _ in range(60)}.items())
    urls = [rng.choice(["http://", "X://", ""]) + "".join(address()) + rng.choice(["", "?a/b", "#://c/"]) for _ in range(400)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = judge_urls(pages, spark.createDataFrame(rules, "rule string, verdict string"))
    assert {r.page_id: (r.rule, r.verdict) for r in found.collect()} == {i: longest_rule(u, rules) for i, u in enumerate(urls)}
    assert judge_urls(pages.limit(0), spark.createDataFrame(rules, "rule string, verdict string")).count() == 0
    assert {r.verdict for r in judge_urls(pages, spark.createDataFrame([], "rule string, verdict string")).collect()} == {"allow"}


def test_archives_hold_every_payload_once(spark):
    rng = random.Random(3)
    bodies = [None, "", "x" * 99, "x" * 100, "é" * 50] + ["".join(rng.choices("ab\r\n", k=rng.randint(90, 110))) for _ in range(10)]
    pages = [(i, f"http://a/{i}", rng.choice(bodies)) for i in rng.sample(range(1000), 80)]
    first, want = {}, {}
    for page, _, body in sorted(pages):
        payload = (body or "").encode()
        origin = first.setdefault(payload, page) if len(payload) >= 100 else page
        want[page] = (len(payload), hashlib.sha256(payload).hexdigest(), *(("response", None) if origin == page else ("revisit", origin)))
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    found = read_warc(write_warc(table)).collect()
    assert {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in found} == want and len(found) == 80
    assert read_warc(write_warc(table.limit(0))).count() == 0


def test_archives_round_trip(spark):
    long = "ä\r\n\r\n" * 60_000
    pages = [(1, "http://a/\r\nb", long), (2, None, long), (3, "http://c/", None), (4, "u", "short"), (5, "u", "short"), (None, "u", long), (1, "u", long)]
    rows = read_warc(write_warc(spark.createDataFrame(pages, "page_id long, url string, html string"))).collect()
    assert sorted((r.page_id or 0, r.payload_bytes, r.record_type, r.refers_to) for r in rows) == [
        (0, 360_000, "response", None), (1, 360_000, "response", None), (1, 360_000, "response", None),
        (2, 360_000, "revisit", 1), (3, 0, "response", None), (4, 5, "response", None), (5, 5, "response", None)]
