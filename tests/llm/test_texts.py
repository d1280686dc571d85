"""Token counts, stores, packing, fingerprints and toxicity on small made-up texts."""

import os
import random
import zlib

import numpy as np
import pytest

from tolltally.llm import ngram_join, toxicity
from tolltally.llm.decontamination import find_leaks
from tolltally.llm.fingerprints import fingerprint, likeness, order_minhash
from tolltally.llm.packing import pack_documents
from tolltally.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER, tokenizer_file
from tolltally.llm.token_counts import chunked_ids, count_tokens
from tolltally.llm.token_store import PerfectHash, read_tokens, write_token_store
from tolltally.llm.tokens import text_encoder

ODD_TEXTS = [None, "", " ", "a", "  two  spaces \n", "tab\tand\r\nfeed", "é é ñ Überraschung.", "日本語。 テスト", "İst ΣΑΣ. 12.5",
             "<|endoftext|> in a text<|endoftext|>", "PARTİ. TATİLİ, KEDİ!", "ab\u095c. b\u0344,", "it's. don't, x" * 40, "unbroken" * 3000, "some words, in a row.\n" * 900]
ROWS = [(i, t, 0, "x") for i, t in enumerate(ODD_TEXTS)] + [(3, "a", 0, "x"), (None, "no id", 0, "x")]
SCHEMA = "doc_id long, text string, start long, id string"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def library_ids(name, text):
    return text_encoder(tokenizer_file(name)).tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", [WORD_TOKENIZER, BYTE_TOKENIZER])
def test_ids_equal_the_librarys_whole_or_in_chunks(name):
    encoder = text_encoder(tokenizer_file(name))
    for text in ODD_TEXTS:
        assert np.frombuffer(encoder.ids(text), "<u4").tolist() == library_ids(name, text)
        if text:
            assert np.concatenate(list(chunked_ids(encoder.tokenizer, text, 700, 30))).tolist() == library_ids(name, text)


@pytest.mark.parametrize("name", [WORD_TOKENIZER, BYTE_TOKENIZER])
def test_ids_of_random_words_equal_the_librarys(name):
    encoder, rng = text_encoder(tokenizer_file(name)), random.Random(1)
    letters = [chr(c) for c in [*range(0xC0, 0x370), *range(0x900, 0x980), *range(0x1E00, 0x1F00), 0xFB01, 0xAC00, 0x1100, 0x1D400]]
    marks = ["", ".", ",", "!?", ")", "-", "'s", " ", "\n", "\u0301", "a", "Z", "9"]
    for _ in range(20_000):
        text = "".join(rng.choice(marks) + rng.choice(letters) + rng.choice(marks) for _ in range(rng.randint(1, 3)))
        assert np.frombuffer(encoder.ids(text), "<u4").tolist() == library_ids(name, text), ascii(text)


def test_counts_keep_every_row(docs):
    rows = count_tokens(docs, tokenizer_file(WORD_TOKENIZER), limit=100, chunk=5000).collect()
    assert sorted((r.n_tokens, r.n_bytes) for r in rows) == sorted(
        (len(library_ids(WORD_TOKENIZER, t)), len((t or "").encode())) for _, t, *_ in ROWS)
    assert count_tokens(docs.limit(0), tokenizer_file(WORD_TOKENIZER)).count() == 0


def test_perfect_hash_is_minimal():
    keys = np.unique(np.random.default_rng(0).integers(-2**62, 2**62, 5000))
    assert sorted(PerfectHash.build(keys).numbers(keys)) == list(range(len(keys)))


def test_token_store_round_trip(spark, docs):
    shards = write_token_store(docs, tokenizer_file(WORD_TOKENIZER), end_id=1)
    found = {r.doc_id: r for r in read_tokens(docs.select("doc_id").union(spark.range(900, 901)), shards).collect()}
    start = len(library_ids(WORD_TOKENIZER, "no id")) + 1
    for i, text in enumerate(ODD_TEXTS):
        ids = [*library_ids(WORD_TOKENIZER, text), 1]
        assert (found[i].start, found[i].n_tokens, found[i].ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids) * (2 if i == 3 else 1)
    assert found[900].n_tokens is None and found[None].n_tokens is None
    assert read_tokens(docs, write_token_store(docs.limit(0), tokenizer_file(WORD_TOKENIZER), 1)).where("start is null").count() == len(ROWS)


def test_packing_holds_every_token_once_without_padding(docs):
    pieces = pack_documents(docs, tokenizer_file(BYTE_TOKENIZER)).toPandas()
    assert pieces["length"].sum() == sum(len(library_ids(BYTE_TOKENIZER, t)) + 1 for _, t, *_ in ROWS)
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        size = own["length"].sum()
        assert (own["offset"] == own["length"].cumsum() - own["length"]).all() and size <= 1024 and size & (size - 1) == 0


def test_pieces_of_a_document_are_its_ids_in_order(spark):
    rng = random.Random(2)
    texts = [None, ""] + [" ".join(rng.choices(["one", "größer", "12", "\n"], k=rng.choice([1, 30, 700, 3000]))) for _ in range(40)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    pieces = pack_documents(docs, tokenizer_file(BYTE_TOKENIZER)).toPandas().sort_values("start")
    for i, text in enumerate(texts):
        ids, place = np.array([*library_ids(BYTE_TOKENIZER, text), 0], "<u4"), 0
        for r in pieces[pieces["doc_id"] == i].itertuples():
            assert (r.start, r.doc_tokens, r.ids_crc32) == (place, len(ids), zlib.crc32(ids[place:place + r.length].tobytes()))
            place += r.length
        assert place == len(ids)
    assert pack_documents(docs.limit(0), tokenizer_file(BYTE_TOKENIZER)).count() == 0


def test_fingerprints_follow_edits(spark):
    words = [f"w{i * 7919 % 1000}" for i in range(600)]
    text, moved = " ".join(words), " ".join(words[300:] + words[:300])
    edited = " ".join(["new", *words[1:]])
    rows = spark.createDataFrame([(text, text), (text, edited), (text, moved), (text, "other text"), ("", None)], "a string, b string")
    same, near, shifted, far, empty = [r[0] for r in rows.select(likeness(fingerprint("a"), fingerprint("b"))).collect()]
    assert same == empty == 1 and 1 > near > shifted > far and near > 0.9
    assert order_minhash("ab") == order_minhash("ab") != order_minhash("ba")


def test_leaks_are_found_despite_edits_and_only_them(spark):
    item = "the quick brown fox jumps over a lazy dog while seven wizards brew strong potions at midnight"
    words = item.split()
    texts = ["Before. " + item.upper() + "! After", "x " + " ".join(words[:5] + ["entirely"] + words[6:]) + " y",
             " ".join(reversed(words)), "the the a the " * 50, None, ""]
    found = find_leaks(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
                       spark.createDataFrame([(7, item), (8, None), (9, " ")], "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id, r.edits) for r in found) == [(0, 7, 0), (1, 7, 1)]


def test_leaks_are_found_whichever_way_a_fifth_of_their_words_is_edited(spark):
    rng = np.random.default_rng(5)
    items = [[f"w{x}" for x in rng.integers(0, 3000, n)] for n in range(5, 65)]
    texts = []
    for words in items:
        places = set(rng.choice(len(words), len(words) // 5, replace=False).tolist())
        for edit in (lambda w: [w, "new"], lambda w: [], lambda w: ["new"]):
            texts.append(" ".join(["before", *(x for i, w in enumerate(words) for x in (edit(w) if i in places else [w])), "after"]))
    found = find_leaks(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
                       spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} >= {(i, i // 3) for i in range(len(texts))}


def test_network_gradients():
    network, rng = toxicity.Network.fresh(3), np.random.default_rng(0)
    x, mask, labels = rng.normal(size=(7, 5, toxicity.INPUTS)).astype("f4"), rng.random((7, 5)) < 0.8, np.array([0, 1, 1, 0, 1])
    mask[0] = True

    def loss():
        z = network.logits(x, mask).astype(float)
        return np.mean(np.log1p(np.exp(z)) - labels * z)

    for name, gradient in network.gradients(x, mask, labels).items():
        weights = network.weights[name]
        at = tuple(n // 2 for n in weights.shape)
        old = weights[at]
        ends = []
        for step in (0.01, -0.01):
            weights[at] = old + step
            ends.append(loss())
        weights[at] = old
        assert gradient[at] == pytest.approx((ends[0] - ends[1]) / 0.02, abs=1e-4), name


def test_every_part_of_an_unbroken_text_counts():
    slots = np.zeros(toxicity.NGRAM_SLOTS, "f4")
    slots[toxicity.ngrams(["zzyzx"])[0][-2]] = 1  # of the five letters alone
    evidence = toxicity.Evidence({}, slots)
    for at in range(190, 600):
        assert evidence.inputs(toxicity.words_of("a" * at + "zzyzx" + "a" * (600 - at)))[:, 1].max() == 1


def test_toxicity_on_held_out_documents(spark):
    from tolltally.llm.queries import document_toxicity, table
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    scored = document_toxicity(spark, folder)
    known = scored.join(table(spark, folder, "labels"), "doc_id").where("held_out and toxic is not null").toPandas()
    assert ((known["predicted"] == known["toxic"]).mean()) > 0.9
    assert known.loc[known["toxic"] == 1, "predicted"].mean() > 0.8
    unlabelled = toxicity.score_toxicity(spark.createDataFrame(ROWS, SCHEMA), toxicity.ToxicityModel())
    assert {r.score for r in unlabelled.collect()} == {0.0}


def test_frequent_ngrams_are_found_by_their_runs():
    rng, frequent = np.random.default_rng(1), np.zeros(1 << 24, bool)
    hashes = ngram_join.scramble(np.arange(1, 4000, dtype=np.uint64))
    frequent[(hashes[:3000] >> np.uint64(40)).astype(int)] = True
    for _ in range(400):
        size = int(rng.integers(12, 200))
        base = rng.choice(hashes[:3000], size, replace=False)
        other = np.append(base[int(rng.integers(0, size // 20 + 1)):], rng.choice(hashes, int(rng.integers(0, size // 20 + 1)), replace=False))
        a, b = np.unique(base), np.unique(other)
        common = len(np.intersect1d(a, b))
        if 100 * common >= 90 * (len(a) + len(b) - common):
            keys = [ngram_join.index_keys(s, frequent, np.zeros_like(frequent), 90)[0] for s in (a, b)]
            assert len(np.intersect1d(*keys))


def test_bits_of_sets_differ_in_no_more_places_than_their_ngrams():
    hashes = ngram_join.scramble(np.arange(1, 3000, dtype=np.uint64))
    for n in (0, 1, 7, 60):
        a, b = (np.stack([ngram_join.parity(s, ngram_join.FINE_PARITY)]) for s in (hashes[n:], hashes))
        assert n % 2 <= ngram_join.differing_bits(a, b)[0] <= n
