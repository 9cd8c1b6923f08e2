"""Benchmark decontamination: find training passages that hold test items.

The test items form a small BM25 index; every passage of every document is a
query against it. An item's term weights are divided by the score the item gets
for its own text, so scores run from 0 to about 1 and one threshold suits items
of any length. All items above it are retrieved, not a top list.

The index stores, for each term, the largest weight in each block of items. The
sum of those maxima bounds the score of every item in the block, so a passage
scores only the items of blocks whose bound reaches the threshold (block-max
WAND). What is retrieved is then verified on five-word shingles: both the
question and the answer of the item must be in the passage.

Items are indexed in groups of bounded size, each sent to the tasks in turn, so
the benchmark may grow without a task holding all of it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.common import text_blocks

#: Items in one index, and in one block of it.
GROUP_ITEMS = 4096
BLOCK_ITEMS = 16
#: Share of an item's own score that a passage must reach to be verified.
RETRIEVE = 0.5
#: Share of an item's shingles that must be in the passage.
OVERLAP = 0.8
SHINGLE = 5
K1, B = 1.2, 0.75
_WORD_BYTES = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def plain_words(text: bytes) -> list[bytes]:
    """Lower-cased words; ASCII punctuation separates them."""
    return text.decode().lower().encode().translate(_WORD_BYTES).split()


def _shingles(words: list[bytes]) -> set[tuple]:
    return set(zip(*(words[k:] for k in range(min(SHINGLE, max(1, len(words)))))))


@dataclass
class ItemIndex:
    """Normalised BM25 weights of a group of items, with block maxima."""

    ids: list[int]
    questions: list[set[tuple]]
    answers: list[set[tuple]]
    terms: dict[bytes, int]
    block_max: np.ndarray  # term x block
    first: np.ndarray  # postings of (term, block) start here
    items: np.ndarray
    weights: np.ndarray
    stride: int

    @classmethod
    def of(cls, rows: list[tuple[int, str, str]]) -> "ItemIndex":
        """From (item_id, question, answer); items without words are left out."""
        parts = [(i, plain_words(q.encode()), plain_words(a.encode())) for i, q, a in rows]
        parts = [p for p in parts if p[1] or p[2]]
        bags = [Counter(q + a) for _, q, a in parts]
        frequency = Counter(w for bag in bags for w in bag)
        terms = {w: k for k, w in enumerate(sorted(frequency))}
        mean = sum(sum(bag.values()) for bag in bags) / max(1, len(bags))
        postings = []
        for item, bag in enumerate(bags):
            length = sum(bag.values())
            weight = {
                w: np.log(1 + (len(bags) - frequency[w] + 0.5) / (frequency[w] + 0.5)) * n * (K1 + 1) / (n + K1 * (1 - B + B * length / mean))
                for w, n in bag.items()
            }
            own = sum(weight.values())
            postings += [(terms[w], item // BLOCK_ITEMS, item, x / own) for w, x in weight.items()]
        postings.sort()
        blocks = -(-len(bags) // BLOCK_ITEMS)
        term, block, items, weights = (np.array(x) for x in zip(*postings)) if postings else (np.zeros(0, np.int64),) * 4
        top = np.zeros((len(terms), blocks), np.float32)
        np.maximum.at(top, (term, block), weights)
        first = np.searchsorted(term * max(1, blocks) + block, np.arange(len(terms) * blocks + 1))
        longest = max((len(q) + len(a) for _, q, a in parts), default=0)
        ids = [i for i, _, _ in parts]
        return cls(ids, [_shingles(q) for _, q, _ in parts], [_shingles(a) for _, _, a in parts], terms, top, first, items, weights, max(64, longest))

    def search(self, texts: list[bytes]) -> Iterator[tuple[int, int, float]]:
        """(text, item id, score) of every verified item, once for each text.

        Passages are two strides long and begin every stride; a stride is at
        least the longest item, so any item lies whole in some passage."""
        if not self.ids:
            return
        split = [plain_words(t) for t in texts]
        term = np.fromiter((k for ws in split for k in map(self.terms.get, ws, repeat(-1))), np.int64)
        sizes = np.array([len(ws) for ws in split])
        passages = -(-sizes // self.stride)
        base = np.cumsum(passages) - passages
        place = np.arange(len(term)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        own = np.repeat(base, sizes) + place // self.stride
        known, later = term >= 0, place >= self.stride
        pairs = [own[known] * len(self.terms) + term[known], (own[known & later] - 1) * len(self.terms) + term[known & later]]
        passage, term = np.divmod(np.unique(np.concatenate(pairs)), len(self.terms))
        if not len(passage):
            return
        begin = np.flatnonzero(np.concatenate([[True], passage[1:] != passage[:-1]]))
        bounds = np.add.reduceat(self.block_max[term], begin, axis=0)
        end = np.append(begin[1:], len(passage))
        found: dict[tuple[int, int], float] = {}
        blocks = self.block_max.shape[1]
        rows, block = np.nonzero(bounds >= RETRIEVE)
        sizes = end[rows] - begin[rows]
        pair = np.repeat(np.arange(len(rows)), sizes)
        at = term[_ranges(begin[rows], sizes)] * blocks + block[pair]
        sizes = self.first[at + 1] - self.first[at]
        hits, pair = _ranges(self.first[at], sizes), np.repeat(pair, sizes)
        place = (pair - block[pair]) * BLOCK_ITEMS + self.items[hits]
        scores = np.bincount(place, self.weights[hits], len(rows) * BLOCK_ITEMS).reshape(-1, BLOCK_ITEMS)
        for i, k in zip(*np.nonzero(scores >= RETRIEVE)):
            item, number = int(block[i] * BLOCK_ITEMS + k), int(passage[begin[rows[i]]])
            text = int(np.searchsorted(base + passages, number, side="right"))
            start = (number - int(base[text])) * self.stride
            if _has_parts(split[text][start : start + 2 * self.stride], self.questions[item], self.answers[item]):
                found[text, item] = max(found.get((text, item), 0.0), float(scores[i, k]))
        for (text, item), score in sorted(found.items()):
            yield text, self.ids[item], score


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size says, one after another."""
    return np.arange(int(sizes.sum())) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def _has_parts(passage: list[bytes], *parts: set[tuple]) -> bool:
    """Whether the passage has enough of the shingles of every part that has any."""
    for part in filter(None, parts):
        width = len(next(iter(part)))
        there = set(zip(*(passage[k:] for k in range(width))))
        if len(part & there) < OVERLAP * len(part):
            return False
    return True


def split_items(benchmark: DataFrame) -> DataFrame:
    """(item_id, question, answer) from items of one text: the answer is the last
    sentence or line, the question what comes before. One sentence is all question."""
    text = F.trim(F.coalesce("text", F.lit("")))
    answer = F.regexp_extract(text, r"(?s)^.*[.?!\n]\s*(\S.*)$", 1)
    parts = benchmark.select("item_id", text.alias("t"), answer.alias("a"))
    return parts.selectExpr("item_id", "left(t, length(t) - length(a)) AS question", "a AS answer")


def item_indexes(items: DataFrame) -> Iterator[ItemIndex]:
    """Indexes over all ``items`` (item_id, question, answer), GROUP_ITEMS at a time."""
    items = items.select("item_id", F.coalesce("question", F.lit("")), F.coalesce("answer", F.lit(""))).toDF("item_id", "question", "answer")
    groups = -(-items.count() // GROUP_ITEMS)
    for group in range(groups):
        part = items if groups == 1 else items.filter(F.pmod(F.xxhash64("item_id", "question", "answer"), F.lit(groups)) == group)
        yield ItemIndex.of(sorted((r["item_id"], r["question"], r["answer"]) for r in part.filter("item_id IS NOT NULL").collect()))


def benchmark_matches(docs: DataFrame, items: DataFrame) -> DataFrame:
    """(doc_id, item_id, score) for each document and each test item found in it.

    Null texts count as empty and match nothing, as do items without words or
    id. Items with equal texts are each reported; repeated rows of ``docs`` are
    searched alike. An empty benchmark gives an empty result."""
    context = docs.sparkSession.sparkContext
    id_type = docs.schema["doc_id"].dataType
    schema = f"doc_id {id_type.simpleString()}, item_id long, score double"
    result = docs.sparkSession.createDataFrame([], schema)
    for index in item_indexes(items):
        shared = context.broadcast(index)  # GROUP_ITEMS items at most

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start, texts in text_blocks(batch.column(1)):
                    if hits := list(shared.value.search(texts)):
                        rows, ids, scores = zip(*hits)
                        yield pa.RecordBatch.from_arrays(
                            [batch.column(0).take(pa.array([start + r for r in rows])), pa.array(ids, pa.int64()), pa.array(scores, pa.float64())],
                            ["doc_id", "item_id", "score"],
                        )

        result = result.union(docs.select("doc_id", "text").mapInArrow(search, schema))
    return result


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no test item, with all their columns.

    Rows are judged one by one where they lie: nothing is shuffled, and rows
    without an id or with a repeated one are judged like others."""
    context = docs.sparkSession.sparkContext
    for index in item_indexes(items):
        shared = context.broadcast(index)
        column = docs.columns.index("text")

        def clean(batches: Iterator[pa.RecordBatch], shared=shared, column=column) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keep = np.ones(batch.num_rows, dtype=bool)
                for start, texts in text_blocks(batch.column(column)):
                    keep[[start + row for row, _, _ in shared.value.search(texts)]] = False
                yield batch.filter(pa.array(keep))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs
