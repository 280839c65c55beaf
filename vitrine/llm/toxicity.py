"""Toxicity of texts from the character n-grams of their words.

A word is the average of its n-grams' vectors, a passage of PASSAGE words the average of
its words, and a linear softmax tells toxic passages from others. Vectors and softmax are
trained together. Misspelt and newly inflected insults share most n-grams with known ones,
so they land close to them. A text is as toxic as its most toxic passage: an insult counts
the same in a long text as in a short one. Passages overlap, so where an insult stands
doesn't matter.

Only whole texts are labelled. Training starts from the passages with words that toxic
texts have more often than others, then goes on with those that the last model found
toxic. A third of the sample isn't trained on; it sets the odds from which a text counts
as toxic.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.shared import ROW_KEY, row_key

PASSAGE = 2
SIZES = (3, 4, 5)        # of character n-grams, word ends included
BUCKETS = 1 << 17        # of hashed n-grams
LEAST_TEXTS = 10         # n-grams that fewer word and text pairs have aren't learnt
DIMENSIONS = 4
STEPS, ROUNDS, RATE = 20, 2, 0.1
KNOWN_WORDS = 500_000
# Labelled texts that the model is fitted on: so many by label, and none longer than this.
SAMPLE, SAMPLE_BYTES = {0: 2000, 1: 900}, 20_000


def words_of(text: bytes | None) -> list[bytes]:
    return [w.strip(b".,;:!?|*$%&#\"'()<>") for w in (text or b"").lower().split()]


def ngrams(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all n-grams, sorted by word, and each word's number of them (1 at least)."""
    marked = [b"<%b>" % w for w in words]
    data = np.frombuffer(b"".join(marked), np.uint8).astype(np.uint64)
    owner = np.repeat(np.arange(len(marked)), [len(w) for w in marked])
    found, owners = [np.full(len(words), BUCKETS - 1)], [np.arange(len(words))]  # one that all words share
    for size in SIZES:
        if len(data) >= size:
            value = np.full(len(data) - size + 1, size, np.uint64)
            for k in range(size):
                value = (value ^ data[k:len(value) + k]) * np.uint64(0x100000001B3)
            whole = owner[:len(value)] == owner[size - 1:]
            found.append(((value ^ value >> np.uint64(29)) % np.uint64(BUCKETS - 1)).astype(np.int64)[whole])
            owners.append(owner[:len(value)][whole])
    owners = np.concatenate(owners)
    return np.concatenate(found)[np.argsort(owners, kind="stable")], np.bincount(owners, minlength=len(words))


def _means(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    starts = np.cumsum(sizes) - sizes
    return np.add.reduceat(values, starts, axis=0) / sizes.reshape(-1, *[1] * (values.ndim - 1))


def _spread(rows: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    """Sums of ``rows`` by their place ``at``."""
    return np.stack([np.bincount(at, column, size) for column in rows.T], axis=1)


def _suspect(counts: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """How much more often toxic texts have each word, as log odds less two standard errors."""
    ours, others = toxic + 0.5, counts - toxic + 0.5
    return np.log(ours / ours.sum()) - np.log(others / others.sum()) - 2 / np.sqrt(ours)


def train(texts: list[bytes], labels: np.ndarray) -> tuple[np.ndarray, float]:
    """What every n-gram adds to the log odds of a passage that consists of it, and the bias."""
    vocabulary: dict[bytes, int] = {}
    ids, sizes, text_of, pairs, pair_label = [], [], [], [], []
    for k, text in enumerate(texts):
        found = [vocabulary.setdefault(w, len(vocabulary)) for w in words_of(text)]
        if found:
            own = np.lib.stride_tricks.sliding_window_view(found, min(PASSAGE, len(found)))
            ids.append(own.ravel())
            sizes += [own.shape[1]] * len(own)
            text_of += [k] * len(own)
        pairs += set(found)
        pair_label += [labels[k]] * (len(pairs) - len(pair_label))
    ids, sizes, text_of = np.concatenate(ids), np.array(sizes), np.array(text_of)
    passage_of, n_words = np.repeat(np.arange(len(sizes)), sizes), len(vocabulary)

    grams, per_word = ngrams(list(vocabulary))
    word_of = np.repeat(np.arange(n_words), per_word)
    n_texts = np.bincount(pairs, minlength=n_words)
    learnt = np.bincount(grams, n_texts[word_of], BUCKETS)[grams] >= LEAST_TEXTS
    used, grams, word_of = *np.unique(grams[learnt], return_inverse=True), word_of[learnt]

    toxic_text = labels[text_of] == 1

    def most(odds: np.ndarray) -> np.ndarray:
        top = np.full(len(texts), -np.inf)
        np.maximum.at(top, text_of, odds)
        return top[text_of]

    words = _suspect(n_texts, np.bincount(pairs, pair_label, n_words))
    odds = np.maximum.reduceat(words[ids], np.cumsum(sizes) - sizes)
    target = toxic_text & ((odds > 1.5) | (odds == most(odds)))
    for _ in range(ROUNDS):
        state = [np.zeros((len(used), DIMENSIONS)), np.random.default_rng(7).normal(0, 1, (DIMENSIONS, 2)), np.zeros(2)]
        moments = [(np.zeros_like(x), np.zeros_like(x)) for x in state]
        weight = np.where(target, 0.5 / target.sum(), 0.5 / max(1, (~target).sum()))[:, None]
        truth = np.stack([~target, target], axis=1)
        for step in range(1, STEPS + 1):
            vectors, softmax, bias = state
            word_vectors = _spread(vectors[grams], word_of, n_words) / per_word[:, None]
            passages = _means(word_vectors[ids], sizes) * PASSAGE
            scores = passages @ softmax + bias
            likely = np.exp(scores - scores.max(axis=1, keepdims=True))
            error = (likely / likely.sum(axis=1, keepdims=True) - truth) * weight
            to_passage = error @ softmax.T * PASSAGE / sizes[:, None]
            to_word = _spread(to_passage[passage_of], ids, n_words) / per_word[:, None]
            slopes = [_spread(to_word[word_of], grams, len(used)), passages.T @ error, error.sum(axis=0)]
            for x, slope, (first, second) in zip(state, slopes, moments):
                # Adam; the large constant keeps rare n-grams, whose slopes are small, near zero.
                first += 0.1 * (slope - first)
                second += 0.01 * (slope ** 2 - second)
                x -= RATE * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-4)
        odds = scores[:, 1] - scores[:, 0]
        target = toxic_text & ((odds > 0) & (odds > most(odds) / 2) | (odds == most(odds)))
    vectors, softmax, bias = state
    out = np.zeros(BUCKETS)
    out[used] = vectors @ (softmax[:, 1] - softmax[:, 0]) * PASSAGE
    return out, float(bias[1] - bias[0])


def fit(texts: list[bytes], labels: list[int]) -> tuple[np.ndarray, float]:
    """The model of ``train``, with the bias set on every third text, which it didn't see."""
    labels = np.array(labels)
    apart = np.arange(len(texts)) % 3 == 2
    if len(set(labels[~apart].tolist())) < 2 or not any(words_of(t) for t in texts):
        return np.zeros(BUCKETS), 4.0 if len(labels) and labels.all() else -4.0
    grams, bias = train([t for t, a in zip(texts, apart) if not a], labels[~apart])
    odds = Scorer((grams, bias)).odds_of([t for t, a in zip(texts, apart) if a])
    toxic = labels[apart] == 1
    if toxic.all() or not toxic.any():
        return grams, bias
    order = np.argsort(odds)
    right = np.cumsum(~toxic[order]) / (~toxic).sum() - np.cumsum(toxic[order]) / toxic.sum()
    best = int(np.argmax(right))
    cut = odds[order][best:best + 2].mean()
    return grams, bias - float(cut)


class Scorer:
    """Texts to probabilities; keeps what it has worked out for the words it has met."""

    def __init__(self, model: tuple[np.ndarray, float]):
        self.grams, self.bias = model
        self._forget()

    def _forget(self) -> None:
        self.ids: dict[bytes, int] = {}
        self.odds = np.empty(0)

    def __call__(self, texts: list[bytes | None]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.odds_of(texts), -50, 50)))

    def odds_of(self, texts: list[bytes | None]) -> np.ndarray:
        if len(self.ids) > KNOWN_WORDS:
            self._forget()
        ids, known = self.ids, len(self.ids)
        found = [[ids.setdefault(w, len(ids)) for w in words_of(text)] for text in texts]
        if len(ids) > known:
            new = list(ids)[known:]
            grams, per_word = ngrams(new)
            self.odds = np.concatenate([self.odds, _means(self.grams[grams], per_word)])
        out = np.full(len(texts), self.bias)
        for k, words in enumerate(found):
            if words:
                size = min(PASSAGE, len(words))
                out[k] += np.convolve(self.odds[words], np.full(size, 1 / size), "valid").max()
        return out


def training_sample(docs: DataFrame, labels: DataFrame) -> tuple[list[bytes], list[int]]:
    """At most SAMPLE texts of each label, picked by a hash of their ids, in that order."""
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text")).where(F.octet_length("text").between(1, SAMPLE_BYTES))
    picked = []
    for label, most in SAMPLE.items():
        ids = labels.where(F.col("toxic") == label).select("doc_id", F.xxhash64("doc_id").alias("h")).distinct()
        ids = ids.orderBy("h", "doc_id").limit(most)
        picked += texts.join(F.broadcast(ids), "doc_id").orderBy("h", "doc_id", "text").limit(most).select(
            "h", "text", F.lit(label).alias("toxic")).collect()
    picked.sort(key=lambda r: (r.h, r.toxic))
    return [bytes(r.text) for r in picked], [r.toxic for r in picked]


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``score`` (0 to 1) of every row of ``docs`` (doc_id, text), by a model fitted on ``labels``.

    ``labels`` has ``doc_id`` and ``toxic`` (1, 0 or NULL) and should leave out rows that are
    to test the model. Returns the row's key, ``doc_id`` and ``score``. Texts without words
    get the score of a passage that speaks neither for nor against. Without labels of both
    kinds, all scores agree with the only label, or are near 0. An empty table gives no rows.
    """
    model = docs.sparkSession.sparkContext.broadcast(fit(*training_sample(docs, labels)))  # BUCKETS numbers

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(model.value)
        for batch in batches:
            for k in range(0, batch.num_rows, 500):
                part = batch.slice(k, 500)
                yield pa.RecordBatch.from_arrays([*part.columns[:3], pa.array(scorer(part.column(3).to_pylist()))],
                                                 names=[*ROW_KEY, "doc_id", "score"])

    rows = docs.select(*row_key(), F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(score, f"{ROW_KEY[0]} long, {ROW_KEY[1]} long, doc_id long, score double")
