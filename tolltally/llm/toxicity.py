"""Toxicity scores from a small recurrent network over words and characters.

Each word enters as six numbers: what the word itself and its character
n-grams say about the label, as log odds seen in the training rows, and its
length. A bidirectional gated recurrent network reads windows of words,
attention pools its states, and the worst eighth of a document's overlapping
windows gives its score, so that one unlucky word in a long text is no verdict.
The network is trained here, with numpy, on a bounded sample of labelled rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW, STRIDE = 64, 48
HIDDEN, INPUTS = 8, 6
NGRAMS, NGRAM_SLOTS = (3, 4, 5), 1 << 17
MARKS = ".,;:!?\"'()[]*%$&#"
MAX_WORDS = 600_000
#: Longer words are read in pieces, and n-grams taken from so many words at once, to bound memory.
LONGEST_WORD, BLOCK_WORDS = 200, 10_000
#: A text scores as the mean of its worst windows, one in so many.
WORST_SHARE = 8


def words_of(text: str | None) -> list[str]:
    """Lower-case words. Long ones, as in text without white space, come in
    pieces that overlap, so that each n-gram lies whole in one of them."""
    words = (text or "").lower().split()
    if max(map(len, words), default=0) <= LONGEST_WORD:
        return words
    shared = max(NGRAMS) - 1
    return [w[i:i + LONGEST_WORD] for w in words for i in range(0, max(1, len(w) - shared), LONGEST_WORD - shared)]


def ngrams(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The slot of each character n-gram of the words, and the word it is from."""
    marked = [f"<{w}>" for w in words]
    codes = np.frombuffer("".join(marked).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    owner = np.repeat(np.arange(len(words)), [len(w) for w in marked])
    slots, owners = [], []
    for n in NGRAMS:
        if len(codes) >= n:
            hashed = np.full(len(codes) - n + 1, n, np.uint64)
            for i in range(n):
                hashed = (hashed + codes[i:len(codes) - n + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
            inside = owner[:len(hashed)] == owner[n - 1:]
            slots.append((hashed[inside] >> np.uint64(40)) % np.uint64(NGRAM_SLOTS))
            owners.append(owner[:len(hashed)][inside])
    return np.concatenate(slots).astype(np.int64), np.concatenate(owners)


@dataclass
class Evidence:
    """Log odds of the label by word and by character n-gram."""
    words: dict[str, float]
    slots: np.ndarray

    @classmethod
    def learn(cls, texts: list[set[str]], labels: np.ndarray) -> Evidence:
        names = sorted(set().union(*texts))
        place = {w: i for i, w in enumerate(names)}
        counts = np.zeros((2, len(names)))
        for text, label in zip(texts, labels):
            counts[int(label), [place[w] for w in text]] += 1
        odds = log_odds(counts, labels)
        by_slot = np.zeros((2, NGRAM_SLOTS))
        for i in range(0, len(names), BLOCK_WORDS):
            slots, owner = ngrams(names[i:i + BLOCK_WORDS])
            by_slot += [np.bincount(slots, c[i + owner], NGRAM_SLOTS) for c in counts]
        telling = np.flatnonzero(np.abs(odds) > 1)
        return cls({names[i]: float(odds[i]) for i in telling}, log_odds(by_slot, labels).astype(np.float32))

    def inputs(self, words: list[str]) -> np.ndarray:
        words = [w.strip(MARKS) or w[:1] for w in words]
        slots, owner = ngrams(words)
        odds = self.slots[slots]
        most, least = np.full(len(words), -9, np.float32), np.full(len(words), 9, np.float32)
        np.maximum.at(most, owner, odds)
        np.minimum.at(least, owner, odds)
        mean = np.bincount(owner, odds, len(words)) / np.maximum(1, np.bincount(owner, minlength=len(words)))
        known = np.array([self.words.get(w, 0.0) for w in words])
        size = np.minimum([len(w) for w in words], 30) / 10
        return np.stack([known, most, least, mean, size, np.ones(len(words))], 1).astype(np.float32)


def log_odds(counts: np.ndarray, labels: np.ndarray) -> np.ndarray:
    rates = (counts + 1) / (np.array([[np.sum(labels == 0)], [np.sum(labels == 1)]]) + 2)
    return np.log(rates[1] / rates[0])


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def gated_states(x: np.ndarray, w: np.ndarray, u: np.ndarray, keep: list | None = None) -> np.ndarray:
    """States of a gated recurrent unit over (step, window, input)."""
    gates, h = x @ w, np.zeros((x.shape[1], HIDDEN), np.float32)
    states = np.empty((*x.shape[:2], HIDDEN), np.float32)
    for t in range(len(x)):
        own = h @ u
        zr = sigmoid(gates[t, :, :2 * HIDDEN] + own[:, :2 * HIDDEN])
        z, r = zr[:, :HIDDEN], zr[:, HIDDEN:]
        c = np.tanh(gates[t, :, 2 * HIDDEN:] + r * own[:, 2 * HIDDEN:])
        if keep is not None:
            keep.append((h, z, r, c, own[:, 2 * HIDDEN:]))
        states[t] = h = c + z * (h - c)
    return states


def gated_gradients(x: np.ndarray, u: np.ndarray, kept: list, d_states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the input and the recurrent weights, back through time."""
    d_gates = np.empty((*x.shape[:2], 3 * HIDDEN), np.float32)
    d_u, d_h = np.zeros_like(u), np.zeros_like(d_states[0])
    for t in reversed(range(len(x))):
        h, z, r, c, own = kept[t]
        d_h = d_h + d_states[t]
        d_c = d_h * (1 - z) * (1 - c * c)
        d_own = np.concatenate([d_h * (h - c) * z * (1 - z), d_c * own * r * (1 - r), d_c * r], 1)
        d_gates[t] = np.concatenate([d_own[:, :2 * HIDDEN], d_c], 1)
        d_u += h.T @ d_own
        d_h = d_h * z + d_own @ u.T
    return np.einsum("tni,tnj->ij", x, d_gates), d_u


@dataclass
class Network:
    """The recurrent network; ``weights`` are those of both directions, the
    attention vector, and the output vector with its bias."""
    weights: dict[str, np.ndarray] = field(default_factory=dict)

    @classmethod
    def fresh(cls, seed: int) -> Network:
        rng = np.random.default_rng(seed)
        shapes = {"w0": (INPUTS, 3 * HIDDEN), "u0": (HIDDEN, 3 * HIDDEN), "w1": (INPUTS, 3 * HIDDEN),
                  "u1": (HIDDEN, 3 * HIDDEN), "attend": (2 * HIDDEN,), "out": (2 * HIDDEN + 1,)}
        return cls({k: rng.normal(0, 0.3, s).astype(np.float32) for k, s in shapes.items()})

    def logits(self, x: np.ndarray, mask: np.ndarray, kept: dict | None = None) -> np.ndarray:
        """Of windows (step, window, input), where ``mask`` marks the words."""
        p, keep = self.weights, ([], []) if kept is not None else (None, None)
        s = np.concatenate([gated_states(x, p["w0"], p["u0"], keep[0]),
                            gated_states(x[::-1], p["w1"], p["u1"], keep[1])[::-1]], 2)
        scores = np.where(mask, s @ p["attend"], np.float32(-30))
        share = np.exp(scores - scores.max(0))
        share /= share.sum(0)
        pooled = np.einsum("tn,tnh->nh", share, s)
        if kept is not None:
            kept.update(keep=keep, s=s, share=share, pooled=pooled)
        return pooled @ p["out"][:-1] + p["out"][-1]

    def gradients(self, x: np.ndarray, mask: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean logistic loss."""
        p, kept = self.weights, {}
        error = ((sigmoid(self.logits(x, mask, kept)) - labels) / len(labels)).astype(np.float32)
        s, share = kept["s"], kept["share"]
        d_pooled = error[:, None] * p["out"][:-1]
        value = np.einsum("tnh,nh->tn", s, d_pooled)
        d_scores = share * (value - (share * value).sum(0)) * mask
        d_s = share[..., None] * d_pooled + d_scores[..., None] * p["attend"]
        w0, u0 = gated_gradients(x, p["u0"], kept["keep"][0], d_s[..., :HIDDEN])
        w1, u1 = gated_gradients(x[::-1], p["u1"], kept["keep"][1], d_s[::-1, :, HIDDEN:])
        return {"w0": w0, "u0": u0, "w1": w1, "u1": u1, "attend": np.einsum("tn,tnh->h", d_scores, s),
                "out": np.append(error @ kept["pooled"], error.sum())}

    def train(self, x: np.ndarray, mask: np.ndarray, labels: np.ndarray, steps: int = 500, batch: int = 200,
              rate: float = 0.01, seed: int = 0) -> None:
        """Adam over random batches."""
        rng = np.random.default_rng(seed)
        first = {k: np.zeros_like(v) for k, v in self.weights.items()}
        second = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for step in range(1, steps + 1):
            pick = rng.integers(0, len(labels), batch)
            for k, g in self.gradients(x[:, pick], mask[:, pick], labels[pick]).items():
                first[k] += 0.1 * (g - first[k])
                second[k] += 0.01 * (g * g - second[k])
                size = rate * min(1, 2 * (1 - step / (steps + 1)))
                self.weights[k] -= size * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-6)


def windows(length: int) -> np.ndarray:
    """First words of the overlapping windows that cover a text."""
    return np.append(np.arange(0, max(0, length - WINDOW), STRIDE), max(0, length - WINDOW))


def window_inputs(table: np.ndarray, ids: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple:
    """Inputs (step, window, input) of windows of word ids, zero past their text, and the mask."""
    at = np.arange(WINDOW)[:, None] + starts
    mask = at < ends
    padded = np.append(ids, 0)
    return table[padded[np.minimum(at, len(ids))]] * mask[..., None], mask


@dataclass
class ToxicityModel:
    """What scoring needs; without labelled rows of both classes every text scores 0."""
    evidence: Evidence | None = None
    network: Network | None = None


def training_sample(labels: DataFrame, sample_rows: int = 2_000) -> DataFrame:
    """At most ``sample_rows`` rows (``id``, ``label``) of either label, 1 or 0,
    picked by a hash of the id. Rows with a null id or label are left out."""
    known = labels.where(F.col("id").isNotNull())
    picked = [known.where(F.col("label") == y).orderBy(F.xxhash64("id", F.lit("toxicity")), "id").limit(sample_rows)
              for y in (0, 1)]
    return picked[0].union(picked[1])


def train_toxicity(sample: DataFrame) -> ToxicityModel:
    """Train on a bounded sample of labelled texts (``id``, ``label``, ``text``).
    Null texts are left out.

    The sample is halved: the inputs of either half use what the other half's
    words say, so the network learns how far to trust them. It trains on the
    most suspect window of each row and on further windows of clean rows.
    """
    rows = sample.where(F.col("text").isNotNull()).select("id", F.col("label").cast("int").alias("label"), "text")
    sample = rows.toPandas().sort_values("id")
    labels = sample["label"].to_numpy(np.int64)
    if len(set(labels)) < 2:
        return ToxicityModel()
    shared: dict[str, str] = {}  # one object per word, however often texts hold it
    texts = [[shared.setdefault(w, w) for w in (w.strip(MARKS) or w[:1] for w in words_of(t))] for t in sample["text"]]
    half = np.arange(len(texts)) % 2
    parts = []
    for h in (0, 1):
        other = np.flatnonzero(half != h)
        evidence = Evidence.learn([set(texts[i]) for i in other], labels[other])
        for i in np.flatnonzero(half == h):
            names = texts[i] or [""]
            table = evidence.inputs(names)
            starts = windows(len(texts[i]))
            x, mask = window_inputs(table, np.arange(len(names)), starts, np.full(len(starts), len(texts[i])))
            suspect = np.argsort(-(x[..., 0] + x[..., 1]).max(0), kind="stable")
            chosen = suspect[:1] if labels[i] else np.unique(np.append(suspect[:2], suspect[len(suspect) // 2:][:2]))
            parts.append((x[:, chosen], mask[:, chosen], np.full(len(chosen), labels[i])))
    nothing = np.zeros((WINDOW, 20, INPUTS), np.float32)
    parts.append((nothing, nothing[..., 0] > 0, np.zeros(20, np.int64)))
    network = Network.fresh(seed=1)
    network.train(*(np.concatenate(p, axis) for p, axis in zip(zip(*parts), (1, 1, 0))))
    return ToxicityModel(Evidence.learn([set(t) for t in texts], labels), network)


class WordInputs(dict):
    """Numbers the words it is asked for, and keeps their inputs in ``table``."""

    def __init__(self, evidence: Evidence):
        super().__init__()
        self.evidence, self.new, self.table = evidence, [], np.zeros((0, INPUTS), np.float32)

    def __missing__(self, word: str) -> int:
        self.new.append(word)
        self[word] = number = len(self)
        return number

    def ids(self, texts: list[list[str]]) -> np.ndarray:
        if len(self) > MAX_WORDS:
            self.clear()
            self.table = self.table[:0]
        ids = np.concatenate([np.fromiter(map(self.__getitem__, t), np.int32, len(t)) for t in texts])
        if self.new:
            blocks = (self.new[i:i + BLOCK_WORDS] for i in range(0, len(self.new), BLOCK_WORDS))
            self.table = np.concatenate([self.table, *map(self.evidence.inputs, blocks)])
            self.new = []
        return ids


def score_texts(model: ToxicityModel, inputs: WordInputs, texts: list[str | None], block: int = 1_024) -> np.ndarray:
    """The score of each text: that of its worst windows, one in eight."""
    words = [words_of(t) for t in texts]
    lengths = np.array([len(w) for w in words])
    ids = inputs.ids([*words, ["."]])
    first = np.cumsum(lengths) - lengths
    starts = [windows(n) for n in lengths]
    counts = np.array([len(s) for s in starts])
    owner = np.repeat(np.arange(len(texts)), counts)
    starts = np.concatenate(starts) + first[owner]
    logits = np.empty(len(owner))
    for i in range(0, len(owner), block):
        own = owner[i:i + block]
        logits[i:i + block] = model.network.logits(
            *window_inputs(inputs.table, ids, starts[i:i + block], (first + lengths)[own]))
    worst = np.lexsort((-logits, owner))
    rank = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    used = -(-counts // WORST_SHARE)
    means = np.bincount(owner, np.where(rank < used[owner], logits[worst], 0)) / used
    return sigmoid(np.clip(means, -30, 30))


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = 0.7,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``score`` from 0 to 1 and ``predicted`` (1 from ``threshold`` on) of each row.

    All overlapping windows of a text count. One output row per input row; a
    null text counts as empty and is scored as well.
    """
    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        inputs = model.network and WordInputs(model.evidence)
        for batch in batches:
            texts = batch.pop("text").tolist()
            scores = [score_texts(model, inputs, texts[i:i + 500]) for i in range(0, len(texts), 500)] if inputs is not None else [np.zeros(len(texts))]
            yield batch.assign(score=np.concatenate(scores))

    narrow = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return (narrow.mapInPandas(score, f"id {narrow.schema['id'].dataType.simpleString()}, score double")
            .select(F.col("id").alias(id_col), "score", (F.col("score") >= threshold).cast("int").alias("predicted")))
