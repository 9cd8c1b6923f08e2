"""Long repeated byte strings removed from a corpus, exactly.

A byte goes if it lies in a string of ``LENGTH`` bytes that also starts anywhere
else in the corpus. Three steps narrow down where such strings start.

1. Texts are parsed into phrases. A phrase begins where a hash of eight bytes is
   smallest in some window of ``WINDOW`` positions, so equal text is parsed alike
   away from its ends, and any string of LENGTH bytes holds ``ROUNDS`` whole
   phrases that are the same in all its copies. Each block builds the
   Burrows-Wheeler transform of its phrases, and reads from it the class of every
   suffix: a hash of its first ROUNDS phrases, refined by one phrase a round.
   Blocks agree on these names without exchanging suffixes, so counting the names
   finds what repeats across blocks. The transforms themselves are not merged into
   one: the classes are a first sieve, and the comparisons below decide.
2. The positions that belong to a suffix of a repeated class share all but a few
   bytes. If that core occurs once, none of them repeats; if it recurs with all
   the bytes around it, all do.
3. Only the rest, near the ends of repeats, is checked position by position, among
   the texts that share a core.

What the counts say is carried to the next pass over the texts as bitmaps of
fixed size. A wrongly set bit costs a comparison and changes no result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.common import stored, text_blocks

LENGTH = 400
WINDOW = 64
ROUNDS = 3
#: Bits of the bitmaps that pass counts on: 16 MB.
BITMAP = 1 << 27
#: Texts above this size are worked on in overlapping slices.
SLICE = 1 << 20
_CORE = LENGTH - WINDOW
_MARGIN = 2 * LENGTH
#: Cores with more different surroundings are compared by shuffled strings, not in
#: one task. Up to here, a core takes 32 MB of a task at most.
CROWD = 1 << 16
_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 1 << 64)
_CODES = np.frombuffer(hashlib.shake_256(b"byte codes").digest(2048), dtype="<u8")
_MIX = np.uint64(0xD6E8FEB86659FD93)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _MIX
    return x ^ (x >> np.uint64(29))


class RangeHashes:
    """Hashes of any byte range of a text, each in constant time."""

    powers = np.ones(1, np.uint64)
    inverses = np.ones(1, np.uint64)

    def __init__(self, data: np.ndarray) -> None:
        if len(self.powers) <= len(data):
            for name, factor in (("powers", _FACTOR), ("inverses", _INVERSE)):
                steps = np.full(2 * len(data) + 1, factor, dtype=np.uint64)
                steps[0] = 1
                setattr(RangeHashes, name, np.cumprod(steps))
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_CODES[data] * self.powers[: len(data)])])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return _mixed((self.sums[end] - self.sums[start]) * self.inverses[start])


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """Minimum or maximum of each run of ``width`` (a power of two) values."""
    step = 1
    while step < width:
        values = pick(values[:-step], values[step:])
        step *= 2
    return values


def phrase_starts(data: np.ndarray) -> np.ndarray:
    """Positions whose eight-byte hash is the smallest of some window."""
    if len(data) < WINDOW + 8:
        return np.zeros(0, np.int64)
    value = data.astype(np.uint64)
    for step in (1, 2, 4):
        value = value[:-step] | (value[step:] << np.uint64(8 * step))
    value = _mixed(value)
    least = _sliding(value, WINDOW, np.minimum)
    # The largest of the minima of the windows around a position is its own
    # value exactly if it is the minimum of one of them.
    around = np.concatenate([np.zeros(WINDOW - 1, np.uint64), least, np.zeros(WINDOW - 1, np.uint64)])
    return np.flatnonzero(_sliding(around, WINDOW, np.maximum) == value)


def transform(phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffix order and Burrows-Wheeler transform of a block's phrases, of which
    the last occurs once and is the smallest."""
    rank = np.unique(phrases, return_inverse=True)[1]
    step = 1
    while rank.max() < len(rank) - 1:
        after = np.concatenate([rank[step:] + 1, np.zeros(min(step, len(rank)), rank.dtype)])[: len(rank)]
        rank = np.unique(rank * (len(rank) + 1) + after, return_inverse=True)[1]
        step *= 2
    order = np.argsort(rank)
    return order, phrases[order - 1]


def refine_classes(symbols: np.ndarray, rounds: int = ROUNDS) -> np.ndarray:
    """Class of each suffix, in suffix order, after ``rounds`` rounds.

    The stable order of the transform's symbols leads from each suffix to the
    one that starts a phrase later."""
    back = np.argsort(symbols, kind="stable")
    classes = np.zeros(len(symbols), np.uint64)
    for _ in range(rounds):
        classes = _mixed(symbols[back] + _mixed(classes[back] + np.uint64(1)))
    return classes


class Block:
    """Candidate positions of some texts.

    Each position from which LENGTH bytes fit belongs to the first phrase start
    at least WINDOW bytes on. Those of one start are ``low`` to ``high``."""

    def __init__(self, parts: list[tuple[int, bytes, int, int]]) -> None:
        """From (text offset, bytes, first position, end of positions), within the bytes."""
        data = np.frombuffer(b"".join(p[1] for p in parts), dtype=np.uint8)
        base = np.cumsum([0, *(len(p[1]) for p in parts)])
        start = phrase_starts(data)
        self.hashes = RangeHashes(data)
        if len(start) < ROUNDS + 1:
            start = start[:0]
        low = np.concatenate([[0], start[:-1] - WINDOW + 1])[: len(start)]
        high = start - WINDOW
        self.part = np.searchsorted(base, start, side="right") - 1
        first = base[:-1] + np.array([p[2] for p in parts])
        end = np.minimum(base[:-1] + np.array([p[3] for p in parts]), base[1:] - LENGTH + 1)
        low, high = np.maximum(low, first[self.part]), np.minimum(high, end[self.part] - 1)
        self.phrases, self.some = start, high >= low
        self.start, self.low, self.high, self.part = (x[self.some] for x in (start, low, high, self.part))
        self.offset = np.array([p[0] for p in parts]) - base[:-1]

    def classes(self) -> np.ndarray:
        """Class of the phrases that follow each start."""
        start = self.phrases
        if not len(start):
            return np.zeros(0, np.uint64)
        symbols = np.append(self.hashes.of(start[:-1], start[1:]) | np.uint64(1), np.uint64(0))
        order, symbols = transform(symbols)
        classes = np.empty_like(symbols)
        classes[order] = refine_classes(symbols)
        return classes[self.some]

    def keep(self, some: np.ndarray) -> None:
        self.start, self.low, self.high, self.part = (x[some] for x in (self.start, self.low, self.high, self.part))

    def cores(self) -> np.ndarray:
        """Hash of the bytes that all positions of a start have in common."""
        return self.hashes.of(self.start - WINDOW, self.start - WINDOW + _CORE)

    def positions(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Part and place of every position, and how many each start has."""
        sizes = self.high - self.low + 1
        part = np.repeat(self.part, sizes)
        return part, np.arange(len(part)) + np.repeat(self.low - np.cumsum(sizes) + sizes, sizes), sizes

    def contexts(self) -> np.ndarray:
        """Hash of all bytes that the strings of a start cover, and where they lie."""
        return _mixed(self.hashes.of(self.low, self.high + LENGTH) + (self.start - self.low).astype(np.uint64))


def _blocks(column: pa.Array) -> Iterator[tuple[np.ndarray, Block]]:
    """(row of each part, block) over all texts; long texts in slices."""
    for first, texts in text_blocks(column):
        rows, parts = [], []
        for i, text in enumerate(texts):
            for at in range(0, max(1, len(text)), SLICE):
                begin = max(0, at - _MARGIN)
                rows.append(first + i)
                parts.append((begin, text[begin : at + SLICE + _MARGIN], at - begin, at - begin + SLICE))
        yield np.array(rows), Block(parts)


def _bits(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    at = keys >> np.uint64(64 - BITMAP.bit_length() + 1)
    return (bitmap[(at >> np.uint64(6)).astype(np.int64)] >> (at & np.uint64(63)) & np.uint64(1)).astype(bool)


def _bitmap(keys: DataFrame, name: str) -> np.ndarray:
    """A bit for the leading bits of each value of column ``name``: at most
    BITMAP / 64 rows come to the driver, whatever the size of the table."""
    shift = 65 - BITMAP.bit_length()
    words = keys.selectExpr(
        f"shiftrightunsigned({name}, {shift + 6}) AS word",
        f"shiftleft(1L, CAST(shiftrightunsigned({name}, {shift}) & 63 AS INT)) AS bit",
    )
    found = words.groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow()
    bitmap = np.zeros(BITMAP // 64, np.uint64)
    bitmap[found["word"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return bitmap


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def repeated_ranges(docs: DataFrame) -> DataFrame:
    """(key, low, high): byte ranges of ``docs`` (key, text) all of whose positions
    start a string that also starts elsewhere. Ranges may overlap."""
    context = docs.sparkSession.sparkContext

    def classes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, block in _blocks(batch.column(1)):
                yield pa.RecordBatch.from_arrays([_signed(block.classes())], ["class"])

    repeated = docs.mapInArrow(classes, "class long").groupBy("class").count().filter("count > 1")
    intervals = context.broadcast(_bitmap(repeated, "class"))  # fixed size

    def cores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, block in _blocks(batch.column(1)):
                block.keep(_bits(intervals.value, block.classes()))
                yield pa.RecordBatch.from_arrays([_signed(block.cores())], ["core"])

    repeated = docs.mapInArrow(cores, "core long").groupBy("core").count().filter("count > 1")
    shared = context.broadcast(_bitmap(repeated, "core"))

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, block in _blocks(batch.column(1)):
                block.keep(_bits(shared.value, block.cores()))
                offset = block.offset[block.part]
                columns = [batch.column(0).take(pa.array(rows[block.part])), _signed(block.cores()), _signed(block.contexts())]
                columns += [pa.array(block.low + offset), pa.array(block.high + offset)]
                yield pa.RecordBatch.from_arrays(columns, ["key", "core", "context", "low", "high"])

    found = stored(docs.mapInArrow(suffixes, "key long, core long, context long, low long, high long"), "repeats")
    contexts = found.groupBy("core", "context").agg(F.count("*").alias("n"))
    whole = stored(found.join(contexts.filter("n > 1"), ["core", "context"], "left_semi").select("key", "low", "high"), "repeats")
    mixed = stored(contexts.groupBy("core").agg(F.count("*").alias("contexts")).filter("contexts > 1"), "repeats")
    ends = context.broadcast(_bitmap(mixed.filter(F.col("contexts") <= CROWD), "core"))

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, block in _blocks(batch.column(1)):
                block.keep(_bits(ends.value, block.cores()))
                part, at, sizes = block.positions()
                strings = np.split(block.hashes.of(at, at + LENGTH), np.cumsum(sizes)[:-1]) if len(sizes) else []
                columns = [_signed(block.cores()), _signed(block.contexts()), batch.column(0).take(pa.array(rows[block.part]))]
                columns += [pa.array(block.low + block.offset[block.part]), pa.array([s.tobytes() for s in strings], pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["core", "context", "key", "low", "strings"])

    edges = docs.mapInArrow(runs, "core long, context long, key long, low long, strings binary")
    # Where a context recurs, all its positions are in ``whole``; one copy is there for the others to meet.
    edges = edges.groupBy("core", "context").agg(F.min(F.struct("key", "low", "strings")).alias("run"))
    edges = edges.select("core", "run.*").repartition("core").sortWithinPartitions("core")
    ranges = whole.union(edges.mapInArrow(_equal_strings, "key long, low long, high long"))

    crowded = mixed.filter(F.col("contexts") > CROWD).select("core")
    if crowded.isEmpty():
        return ranges
    crowds = context.broadcast(_bitmap(crowded, "core"))

    def positions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, block in _blocks(batch.column(1)):
                block.keep(_bits(crowds.value, block.cores()))
                part, at, _ = block.positions()
                columns = [batch.column(0).take(pa.array(rows[part])), pa.array(at + block.offset[part]), _signed(block.hashes.of(at, at + LENGTH))]
                yield pa.RecordBatch.from_arrays(columns, ["key", "low", "string"])

    single = stored(docs.mapInArrow(positions, "key long, low long, string long"), "repeats")
    again = single.groupBy("string").count().filter("count > 1").select("string")
    return ranges.union(single.join(again, "string", "left_semi").select("key", "low", F.col("low").alias("high")))


def _equal_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ranges of positions whose string occurs again, from rows (core, key, low,
    strings) in order of core. Equal strings have equal cores, so rows are let go
    as soon as their core is over."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        cores = batch.column(0).to_numpy()
        if not len(cores):
            continue
        last = int(np.searchsorted(cores, cores[-1]))  # the last core may go on
        if last or held and held[-1].column(0)[-1].as_py() != cores[0]:
            yield from _repeated_runs([*held, batch.slice(0, last)])
            held = []
        held.append(batch.slice(last))
    yield from _repeated_runs(held)


def _repeated_runs(rows: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    table = pa.Table.from_batches(rows) if rows else None
    if not table:
        return
    strings = [s.as_py() for s in table["strings"]]
    string = np.frombuffer(b"".join(strings), np.uint64)
    _, name, count = np.unique(string, return_inverse=True, return_counts=True)
    again = count[name] > 1
    sizes = np.array([len(s) // 8 for s in strings])
    ends = np.cumsum(sizes)
    row = np.repeat(np.arange(len(sizes)), sizes)
    before = np.concatenate([[False], again[:-1]])
    before[(ends - sizes)[sizes > 0]] = False
    after = np.concatenate([again[1:], [False]])
    after[(ends - 1)[sizes > 0]] = False
    first, last = np.flatnonzero(again & ~before), np.flatnonzero(again & ~after)
    place = table["low"].to_numpy()[row[first]] - (ends - sizes)[row[first]]
    key = table["key"].to_numpy()[row[first]]
    yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(place + first), pa.array(place + last)], ["key", "low", "high"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, text_bytes, n_bytes, n_removed, n_spans) for every row of ``docs``.

    ``text_bytes`` is what remains of the text's UTF-8 bytes; n_spans counts the
    maximal runs removed. Strings are judged on the input and never cross from
    one text to another; overlapping ones count. Null texts count as empty.
    Rows without an id take part like others, and repeated rows are copies of
    each other, so that all of them lose what they share."""
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("key", F.xxhash64("doc_id", "text"))
    ranges = repeated_ranges(rows.select("key", "text"))
    ranges = ranges.groupBy("key").agg(F.sort_array(F.collect_list(F.struct("low", "high"))).alias("ranges"))
    joined = rows.join(ranges.hint("merge"), "key", "left")
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts, ranges = (batch.column(k) for k in range(3))
            out: list[tuple[bytes, int, int, int]] = []
            for text, found in zip(texts, ranges):
                data = text.as_py().encode()
                if not found.is_valid:
                    out.append((data, len(data), 0, 0))
                    continue
                low, high = (found.values.field(k).to_numpy() for k in (0, 1))
                change = np.zeros(len(data) + 1, np.int64)
                np.add.at(change, low, 1)
                np.add.at(change, high + LENGTH, -1)
                gone = np.cumsum(change[:-1]) > 0
                spans = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
                out.append((np.frombuffer(data, np.uint8)[~gone].tobytes(), len(data), int(gone.sum()), spans))
            if out:
                columns = [pa.array(c, t) for c, t in zip(zip(*out), (pa.binary(), *[pa.int64()] * 3))]
                yield pa.RecordBatch.from_arrays([ids, *columns], ["doc_id", "text_bytes", "n_bytes", "n_removed", "n_spans"])

    schema = f"doc_id {id_type}, text_bytes binary, n_bytes long, n_removed long, n_spans long"
    return joined.select("doc_id", "text", "ranges").mapInArrow(cut, schema)
