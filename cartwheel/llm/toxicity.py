"""Toxicity scores from subword bags.

A text is the bag of its words' character n-grams, word ends included. Every
n-gram has a learned vector; their average goes into a two-class softmax, and
both parts are trained together. A misspelt or inflected word shares most of
its n-grams with the word it comes from, so it is scored like it.

N-grams are taken over UTF-8 bytes and hashed into a fixed number of buckets,
which bounds the model whatever the corpus holds. Since the softmax is linear
in the average, the trained model folds into one weight per bucket; scoring is
a table lookup and needs no vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.common import text_blocks

ORDERS = (3, 4, 5, 6)
BUCKET_BITS = 18
#: Labelled texts of each class that training uses at most.
TRAINING_TEXTS = 3500
PASSES = 20
RATE = 0.8
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))
_MIX = np.uint64(0x9E3779B97F4A7C15)


def subword_buckets(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each n-gram length: the bucket at every byte of the texts, whether an
    n-gram starts there, and where each text starts."""
    joined = [b" " + t.translate(_LETTERS) + b" " for t in texts]
    starts = np.cumsum([0, *map(len, joined[:-1])])
    data = np.frombuffer(b"".join(joined) + b" " * max(ORDERS), dtype=np.uint8)
    size = len(data) - max(ORDERS)
    letter = data != 32
    value = data[:size].astype(np.uint64)
    inside = np.ones(size, dtype=bool)
    for n in range(2, max(ORDERS) + 1):
        value |= data[n - 1 : n - 1 + size].astype(np.uint64) << np.uint64(8 * (n - 1))
        if n > 2:  # a space may only be the first or last byte
            inside &= letter[n - 2 : n - 2 + size]
        if n in ORDERS:
            yield ((value * _MIX) >> np.uint64(64 - BUCKET_BITS)).view(np.int64), inside, starts


@dataclass
class SubwordModel:
    """One weight per bucket, applied to the average of a text's n-grams."""

    weights: np.ndarray
    bias: float
    #: Log-odds of a text without any known n-gram: those of the label among all labelled texts.
    unknown: float

    def scores(self, texts: list[bytes]) -> np.ndarray:
        total, count = np.zeros(len(texts)), np.zeros(len(texts))
        for bucket, inside, starts in subword_buckets(texts):
            total += np.add.reduceat(self.weights.take(bucket) * inside, starts, dtype=np.float64)
            count += np.add.reduceat(inside, starts, dtype=np.int64)
        # Weights of unknown n-grams are zero, and so is their sum only if all are unknown.
        odds = np.where(total == 0, self.unknown, total / np.maximum(count, 1) + self.bias)
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def _bag(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The different buckets of a text, and the share of its n-grams in each."""
    found = np.concatenate([bucket[inside].astype(np.int32) for bucket, inside, _ in subword_buckets([text])])
    bucket, n = np.unique(found, return_counts=True)
    return bucket, (n / max(1, n.sum())).astype(np.float32)


def fit_subwords(
    texts: list[bytes], labels: np.ndarray, share: float, size: int = 4, passes: int = PASSES, seed: int = 7
) -> SubwordModel:
    """Train vectors and softmax together with Adam on the mean cross-entropy.

    With two classes the softmax depends on the difference of its two columns
    alone, so that difference is what is learned. ``share`` is the share of
    label 1 among all labelled texts: the texts given here may be balanced, and
    the bias is moved back to that share. With one class only, every text gets
    that share as its score."""
    prior = float(np.clip(share, 1e-4, 1 - 1e-4))
    unknown = float(np.log(prior / (1 - prior)))
    buckets = 1 << BUCKET_BITS
    if len(set(labels.tolist())) < 2:
        return SubwordModel(np.zeros(buckets, np.float32), unknown, unknown)
    bags = [_bag(text) for text in texts]  # joined for one batch at a time, to hold them once
    seen_in = np.zeros(buckets, np.int32)
    for bucket, _ in bags:
        seen_in[bucket] += 1
    common = seen_in >= 3  # n-grams of one or two texts teach nothing
    for bucket, weight in bags:
        weight *= common[bucket]

    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 0.1, (buckets, size)).astype(np.float32)
    column = rng.normal(0, 1, size).astype(np.float32)
    bias = np.zeros(1, np.float32)
    params = [vectors, column, bias]
    first_moment, second_moment = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    step, batch = 0, max(1, len(texts) // 256)
    for epoch in range(passes):
        for chosen in np.array_split(rng.permutation(len(texts)), batch):
            step += 1
            b, w = (np.concatenate(parts) for parts in zip(*(bags[i] for i in chosen)))
            owner = np.repeat(np.arange(len(chosen)), [len(bags[i][0]) for i in chosen])
            logit = np.bincount(owner, (vectors @ column)[b] * w, len(chosen)) + bias
            error = (1 / (1 + np.exp(-np.clip(logit, -30, 30))) - labels[chosen]) / len(chosen)
            pull = np.bincount(b, w * error[owner], buckets).astype(np.float32)
            grads = [np.outer(pull, column), pull @ vectors, error.sum(keepdims=True)]
            rate = RATE * (1 - epoch / passes)
            for param, grad, m, v in zip(params, grads, first_moment, second_moment, strict=True):
                m += 0.1 * (grad - m)
                v += 0.01 * (grad * grad - v)
                param -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    seen = float(np.clip(labels.mean(), 1e-4, 1 - 1e-4))
    shift = unknown - np.log(seen / (1 - seen))
    return SubwordModel((vectors @ column) * common, float(bias[0] + shift), unknown)


def train_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", per_class: int = TRAINING_TEXTS) -> SubwordModel:
    """Fit on ``labels`` (doc_id, ``label`` 0 or 1) of ``docs`` (doc_id, text).

    At most ``per_class`` texts of each class are used, chosen by a hash of the
    id; only they reach Spark's driver. Rows without an id or a label are left out."""
    given = labels.select(F.col("doc_id").alias("id"), F.col(label).cast("int").alias("y")).filter("id IS NOT NULL AND y IN (0, 1)")
    counts = {r["y"]: r["n"] for r in given.groupBy("y").agg(F.count("*").alias("n")).collect()}
    some = None
    for y in (0, 1):
        part = given.filter(F.col("y") == y).orderBy(F.xxhash64("id"), "id").limit(per_class)
        some = part if some is None else some.unionByName(part)
    texts = docs.select(F.col("doc_id").alias("id"), F.coalesce("text", F.lit("")).alias("text"))
    rows = texts.join(F.broadcast(some), "id").select("id", "y", "text").collect()  # at most 2 * per_class
    rows.sort(key=lambda r: (r["id"], r["y"], r["text"]))
    share = counts.get(1, 0) / max(1, sum(counts.values()))
    return fit_subwords([r["text"].encode() for r in rows], np.array([r["y"] for r in rows], dtype=np.int64), share)


def score_toxicity(docs: DataFrame, model: SubwordModel) -> DataFrame:
    """(doc_id, score) for every row of ``docs``; only doc_id and text are read.

    The score is between 0 and 1. Null and empty texts, and those without any
    n-gram that training saw, say nothing: they get the share of toxic texts among
    the labelled ones.
    Repeated rows are scored alike."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a fixed number of buckets
    id_type = docs.schema["doc_id"].dataType

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [shared.value.scores(texts) for _, texts in text_blocks(batch.column(1))]
            if parts:
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate(parts))], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {id_type.simpleString()}, score double")


def drop_toxic(docs: DataFrame, model: SubwordModel, limit: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score below ``limit``, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    column = docs.columns.index("text")

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [shared.value.scores(texts) < limit for _, texts in text_blocks(batch.column(column))]
            yield batch.filter(pa.array(np.concatenate(parts))) if parts else batch

    return docs.mapInArrow(clean, docs.schema)
