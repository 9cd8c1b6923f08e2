"""Choosing the documents that look most like a target collection.

Runs of one to three words are hashed into buckets. A bucket's gain is the
logarithm of how much more often it occurs in the target than in the corpus; a
document's weight is the sum of its gains. Weights get Gumbel noise from the
document's id, so that taking the highest scores draws documents without
replacement, in proportion to their importance.

Only one number a bucket reaches the driver. The lowest score drawn is found
without sorting the corpus: a quantile sketch brackets it, exact counts outside
the bracket confirm that or widen it, and only the scores inside are sorted.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.llm.common import stored
from cartwheel.operators.numbering import number_rows

BUCKETS = 10_000
#: Documents with fewer words are scored but never drawn.
LEAST_WORDS = 20
#: Rank error of the sketch that brackets the lowest score is 1 / ACCURACY.
ACCURACY = 10_000
#: Long texts are split into words in parts of about this many bytes.
PART_BYTES = 1 << 20


def _folded(byte: int) -> int:
    """A-Z as a-z; digits, letters and all of UTF-8 beyond ASCII as they are; else a space."""
    char = bytes([byte]).lower()
    return char[0] if byte > 127 or char.isalnum() else 32


_FOLD = bytes(map(_folded, range(256)))


def text_buckets(text: bytes) -> Iterator[tuple[int, np.ndarray]]:
    """Number of words and the buckets of their runs, for each part of a text.

    A run's checksum continues that of the run one word shorter, so two numbers
    carry everything that is needed from one part to the next."""
    text = text.translate(_FOLD)
    start, last_word, last_pair = 0, None, None
    while start < len(text):
        end = text.find(b" ", start + PART_BYTES)
        end = len(text) if end < 0 else end
        words = text[start:end].split()
        start = end
        if not words:
            continue
        joined = [b" " + w for w in words]
        singles = list(map(crc32, words))
        before = singles[:-1] if last_word is None else [last_word, *singles[:-1]]
        pairs = list(map(crc32, joined[len(words) - len(before) :], before))
        before = pairs[:-1] if last_pair is None else [last_pair, *pairs[:-1]]
        triples = list(map(crc32, joined[len(words) - len(before) :], before))
        last_word, last_pair = singles[-1], pairs[-1] if pairs else None
        yield len(words), np.array(singles + pairs + triples, dtype=np.int64) % BUCKETS


def bucket_counts(docs: DataFrame) -> np.ndarray:
    """How often each bucket occurs in all texts of ``docs``; null texts have no words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in batch.column(0).cast(pa.large_binary()):
                for _, buckets in text_buckets(text.as_py() or b""):
                    totals += np.bincount(buckets, minlength=BUCKETS)
        found = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(totals[found])], ["bucket", "n"])

    rows = docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    totals = np.zeros(BUCKETS, np.int64)
    for bucket, n in rows.collect():
        totals[bucket] = n
    return totals


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of a bucket's shares in target and corpus, smoothed by one, rounded down."""
    all_corpus, all_target = float(corpus.sum() + BUCKETS), float(target.sum() + BUCKETS)
    ratios = (target + 1.0) * all_corpus / ((corpus + 1.0) * all_target)
    return np.array([math.floor(1000 * math.log(r)) for r in ratios.tolist()], dtype=np.int64)


def weigh_documents(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """(doc_id, n_words, n_features, weight) of every row; a text without words weighs 0."""
    shared = docs.sparkSession.sparkContext.broadcast(gains)  # one number a bucket
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gains = shared.value
        for batch in batches:
            sums = np.zeros((3, batch.num_rows), np.int64)
            for i, text in enumerate(batch.column(1).cast(pa.large_binary())):
                for words, buckets in text_buckets(text.as_py() or b""):
                    sums[:, i] += words, len(buckets), gains[buckets].sum()
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, sums)], ["doc_id", "n_words", "n_features", "weight"])

    return docs.select("doc_id", "text").mapInArrow(weigh, f"doc_id {id_type}, n_words long, n_features long, weight long")


def gumbel_noise(doc_id: str, seed: int) -> Column:
    """Thousandths of a Gumbel variable fixed by seed and id, rounded down; a null id counts as empty."""
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit("")))
    number = F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("long")
    return F.floor(-1000 * F.log(-F.log((number + 0.5) / 4294967296.0)))


def lowest_drawn(scores: DataFrame, wanted: int, rows: int) -> int:
    """The ``wanted``-th highest ``score`` of a table of ``rows`` rows."""
    place, width = 1 - wanted / rows, 2 / ACCURACY
    while True:
        ends = [max(0.0, place - width), min(1.0, place + width)]
        low, high = scores.agg(F.percentile_approx("score", ends, ACCURACY)).first()[0]
        inside = F.col("score").between(low, high)
        above, within = scores.agg(F.count_if(F.col("score") > high), F.count_if(inside)).first()
        if above < wanted <= above + within:
            break
        width *= 4  # ends at the whole range
    # Different whole numbers in a narrow bracket: few, however many rows hold them.
    counts = scores.filter(inside).groupBy("score").agg(F.count("*").alias("n"))
    upto = counts.withColumn("upto", F.sum("n").over(Window.orderBy(F.desc("score"))) + above)
    return upto.filter(F.col("upto") >= wanted).agg(F.max("score")).first()[0]


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, seed: int = 42, least_words: int = LEAST_WORDS) -> DataFrame:
    """(doc_id, n_words, n_features, weight, score, rank) of every row of ``docs``.

    ``percent`` of the documents with ``least_words`` words, rounded down, are
    drawn to resemble the texts of ``target``; ``rank`` numbers them by falling
    score, ties by id, and is null for the others. Null texts have no words.
    Rows with one id have the same noise and are drawn singly. Other columns are
    ignored; empty tables give an empty result, or a draw by document length and
    rarity if only the target is empty."""
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    weighed = weigh_documents(docs, gains)
    scored = stored(weighed.withColumn("score", F.col("weight") + gumbel_noise("doc_id", seed)), "resampling")
    drawable = F.col("n_words") >= least_words
    rows = scored.filter(drawable).count()
    wanted = rows * percent // 100
    if not wanted:
        return scored.withColumn("rank", F.lit(None).cast("long"))
    drawn = drawable & (F.col("score") >= lowest_drawn(scored.filter(drawable), wanted, rows))
    ranked = number_rows(scored.filter(drawn), [], [F.desc("score"), F.asc("doc_id")], "rank")
    # Rows that tie with the lowest score drawn may be too many by a few.
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= wanted, F.col("rank")))
    return ranked.unionByName(scored.filter(~drawn).withColumn("rank", F.lit(None).cast("long")))
