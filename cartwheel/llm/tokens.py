"""Token ids of whole texts, and a file format for them with random access.

The format stores ids in levels of eight bits (directly addressable codes).
Level 0 has the low byte of every id; a bitmap marks the ids that continue, and
their next bytes form level 1, and so on. A rank directory holds the number of
set bits before each run of 512, so the place of an id's next byte is found by
one lookup and one short count: any single id can be read without decoding its
neighbours.
"""

from __future__ import annotations

import hashlib
import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.llm.common import text_blocks
from cartwheel.session import run_folder

#: Ids in one stored segment, at least, unless the task has no more.
SEGMENT_IDS = 1 << 18
#: Words an encoder remembers before it starts afresh.
KNOWN_WORDS = 1_200_000
_RUN = 512
_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: First bytes of the marks U+0300 to U+036F in UTF-8; others never join an ASCII letter.
_COMBINING = (b"\xcc", b"\xcd")
_ENCODERS: dict[str, "WordEncoder"] = {}


class WordEncoder:
    """Encodes with a ``tokenizers`` model that never joins words across white space.

    The ids of a word don't depend on its neighbours then, so each different
    word is encoded once and looked up afterwards; words that differ in case alone
    are one if the model ignores case. Results equal those of encoding the whole
    text."""

    def __init__(self, definition: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task per core
        from tokenizers import Tokenizer

        self.model = Tokenizer.from_str(definition)
        self.mark = "<|endoftext|>"
        self.mark_id = self.model.token_to_id(self.mark)
        normalizer = self.model.normalizer
        self.ignores_case = normalizer is not None and normalizer.normalize_str(_LETTERS) == _LETTERS.lower()
        self.forget()

    def forget(self) -> None:
        self.known: dict[bytes, int] = {}
        self.ids, self.used = np.zeros(1 << 20, np.uint32), 0
        self.start, self.length = np.zeros(1 << 16, np.int64), np.zeros(1 << 16, np.int64)

    def folded(self, text: bytes) -> bytes:
        """The text with a-z for A-Z, unless that could change its ids: in special
        tokens, or before combining marks, which may join one case only."""
        if not self.ignores_case or b"<|" in text or any(mark in text for mark in _COMBINING):
            return text
        return text.lower()

    def learn(self, words: list[bytes]) -> None:
        """Encode new words in one call, a special token between them."""
        odd = [w for w in words if b"<|" in w]
        plain = [w for w in words if b"<|" not in w] if odd else words
        text = self.mark.join([*(w.decode() for w in plain), ""])
        ids = np.array(self.model.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype=np.uint32)
        cuts = np.flatnonzero(ids == self.mark_id)
        lengths = np.diff(cuts, prepend=-1) - 1
        ids = np.delete(ids, cuts)
        for word in odd:  # these may hold special tokens themselves
            found = self.model.encode(word.decode(), add_special_tokens=False).ids
            ids, lengths = np.append(ids, np.array(found, np.uint32)), np.append(lengths, len(found))
        first, last, end = len(self.known), len(self.known) + len(words), self.used + len(ids)
        self.known.update(zip([*plain, *odd], range(first, last)))
        while end > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        while last > len(self.start):
            self.start, self.length = (np.concatenate([x, np.zeros_like(x)]) for x in (self.start, self.length))
        self.ids[self.used : end] = ids
        self.length[first:last] = lengths
        self.start[first:last] = self.used + np.cumsum(lengths) - lengths
        self.used = end

    def _places(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Place of every word of the texts, and each text's number of words."""
        if len(self.known) > KNOWN_WORDS:
            self.forget()
        split = [self.folded(t).split() for t in texts]
        if new := set().union(*split).difference(self.known):
            self.learn(list(new))
        counts = np.array([len(w) for w in split], dtype=np.int64)
        return np.fromiter(map(self.known.__getitem__, chain.from_iterable(split)), np.int64, int(counts.sum())), counts

    def lengths(self, texts: list[bytes]) -> np.ndarray:
        """Number of ids of each text."""
        place, counts = self._places(texts)
        sums = np.concatenate([[0], np.cumsum(self.length[place])])
        return np.diff(sums[np.concatenate([[0], np.cumsum(counts)])])

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """Ids of each text."""
        place, counts = self._places(texts)
        length = self.length[place]
        ends = np.cumsum(length)
        total = int(ends[-1]) if len(ends) else 0
        ids = self.ids[np.arange(total) + np.repeat(self.start[place] - ends + length, length)]
        sums = np.concatenate([[0], ends])
        return np.split(ids, sums[np.cumsum(counts)][:-1])


def word_encoder(definition: str) -> WordEncoder:
    """One encoder per Python worker, kept between tasks."""
    key = hashlib.sha256(definition.encode()).hexdigest()
    if key not in _ENCODERS:
        _ENCODERS[key] = WordEncoder(definition)
    return _ENCODERS[key]


def read_definition(path: str) -> str:
    """A tokenizer's JSON file as text: read once here, then sent to the tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()


@dataclass
class AddressableIds:
    """Ids in byte levels; see the module's description."""

    levels: list[np.ndarray]
    bitmaps: list[np.ndarray]
    ranks: list[np.ndarray]

    @classmethod
    def of(cls, ids: np.ndarray) -> "AddressableIds":
        levels, bitmaps, ranks = [], [], []
        rest = ids.astype(np.uint32)
        while True:
            levels.append((rest & np.uint32(255)).astype(np.uint8))
            more = rest > 255
            packed = np.packbits(more, bitorder="little")
            bitmaps.append(np.concatenate([packed, np.zeros(-len(packed) % (_RUN // 8), np.uint8)]))
            runs = np.bitwise_count(bitmaps[-1]).reshape(-1, _RUN // 8).sum(1, dtype=np.uint32)
            ranks.append(np.concatenate([[0], np.cumsum(runs)[:-1]]).astype(np.uint32) if len(runs) else runs)
            if not more.any():
                return cls(levels, bitmaps, ranks)
            rest = rest[more] >> np.uint32(8)

    def __getitem__(self, i: int) -> int:
        value = 0
        for k, (level, bitmap, rank) in enumerate(zip(self.levels, self.bitmaps, self.ranks)):
            value |= int(level[i]) << (8 * k)
            if not bitmap[i >> 3] >> (i & 7) & 1:
                return value
            run = i // _RUN
            before = bitmap[run * (_RUN // 8) : i >> 3]
            i = int(rank[run]) + int(np.bitwise_count(before).sum()) + int(bitmap[i >> 3] & ((1 << (i & 7)) - 1)).bit_count()
        return value

    def all(self) -> np.ndarray:
        values = self.levels[-1].astype(np.uint32)
        for level, bitmap in zip(self.levels[-2::-1], self.bitmaps[-2::-1]):
            more = np.unpackbits(bitmap, count=len(level), bitorder="little").astype(bool)
            upper, values = values, level.astype(np.uint32)
            values[more] |= upper << np.uint32(8)
        return values

    def to_bytes(self) -> bytes:
        """Number of levels, their lengths (little-endian), then each level, bitmap and directory."""
        head = np.array([len(self.levels), *map(len, self.levels)], dtype="<u4").tobytes()
        parts = zip(self.levels, self.bitmaps, self.ranks)
        return head + b"".join(x.tobytes() for level, bits, rank in parts for x in (level, bits, rank.astype("<u4")))

    @classmethod
    def from_bytes(cls, data: bytes) -> "AddressableIds":
        count = int(np.frombuffer(data, "<u4", 1)[0])
        at, parts = 4 * (count + 1), []
        for size in np.frombuffer(data, "<u4", count, 4).tolist():
            runs = -(-size // _RUN)
            level = np.frombuffer(data, np.uint8, size, at)
            bits = np.frombuffer(data, np.uint8, runs * _RUN // 8, at + size)
            rank = np.frombuffer(data, "<u4", runs, at + size + len(bits))
            at += size + len(bits) + 4 * runs
            parts.append((level, bits, rank))
        return cls(*(list(x) for x in zip(*parts)))


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int, path: str | None = None) -> str:
    """Encode whole texts and write them, in ascending doc_id order, under ``path``.

    ``end_id`` follows the ids of each row. The files are Parquet: a row is a
    segment of consecutive documents with their ids, their numbers of tokens,
    and the tokens as AddressableIds bytes. Texts are sorted before they are
    encoded, so nothing is encoded twice. Null texts count as empty; rows
    without an id come first; repeated ids are kept as documents of their own.
    Returns the folder."""
    spark = docs.sparkSession
    path = path or f"{run_folder(spark, 'tokens')}/files"
    definition = spark.sparkContext.broadcast(read_definition(tokenizer))  # one vocabulary file

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(definition.value)
        names: list = []
        parts: list[np.ndarray] = []
        first = size = 0

        def segment() -> pa.RecordBatch:
            data = AddressableIds.of(np.concatenate(parts)).to_bytes()
            columns = [[first], [names], [[len(p) for p in parts]], [data]]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], fields)

        fields = ["segment", "doc_ids", "n_tokens", "ids"]
        types = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.large_binary()]
        for batch in batches:
            keys = batch.column(0).to_pylist()
            for start, texts in text_blocks(batch.column(1)):
                for name, ids in zip(keys[start:], encoder.encode(texts)):
                    names.append(name)
                    parts.append(np.append(ids, np.uint32(end_id)))
                    size += len(parts[-1])
                    if size >= SEGMENT_IDS:
                        yield segment()
                        names, parts, first, size = [], [], first + 1, 0
        if parts:
            yield segment()

    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange(n, "doc_id").sortWithinPartitions("doc_id")
    found = ordered.mapInArrow(segments, "segment long, doc_ids array<long>, n_tokens array<long>, ids binary")
    found.withColumn("part", F.spark_partition_id()).write.parquet(path)
    return path


def read_token_files(spark, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document in the files.

    ``start`` is the number of tokens before the document; ids_crc32 is the
    checksum of its ids as little-endian 32-bit integers."""
    files = spark.read.parquet(path)
    sizes = files.groupBy("part").agg(F.sum(F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, x: a + x)).alias("n"))
    # One row for each task that wrote: small enough for one window and a broadcast.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("part_start"))
    size = F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, x: a + x)
    within = Window.partitionBy("part").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    places = files.select("part", "segment", size.alias("n")).select(
        "part", "segment", F.coalesce(F.sum("n").over(within), F.lit(0)).alias("segment_start")
    )

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, segment, names, sizes, data in zip(*(column for column in batch.columns)):
                ids = AddressableIds.from_bytes(data.as_py()).all().astype("<u4")
                ends = np.cumsum(sizes.values.to_numpy())
                starts = ends - sizes.values.to_numpy()
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(starts.tolist(), ends.tolist())]
                n = len(sums)
                columns = [pa.array([part.as_py()] * n, pa.int32()), pa.array([segment.as_py()] * n, pa.int64()), names.values, pa.array(starts), pa.array(ends - starts), pa.array(sums, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["part", "segment", "doc_id", "offset", "n_tokens", "ids_crc32"])

    rows = files.select("part", "segment", "doc_ids", "n_tokens", "ids").mapInArrow(
        documents, "part int, segment long, doc_id long, offset long, n_tokens long, ids_crc32 long"
    )
    return (
        rows.join(places, ["part", "segment"])
        .join(F.broadcast(starts), "part")
        .select("doc_id", (F.col("part_start") + F.col("segment_start") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32")
    )
