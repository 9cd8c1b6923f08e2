"""Packing documents into windows of several context sizes, without padding.

A document is cut into whole longest windows and a rest. The rest is routed to
the smallest context size that holds it. Each size is packed in turn, longest
rests first: a rest opens a window, and shorter rests fill the gap, if possible
one or two that fit exactly. Only if none is short enough is one cut. All windows
are full then, but for the last one of a pool.

Windows are dealt to training steps in turn, size by size, so every step group
has the same number of tokens and the same mix of context sizes.

Texts are encoded once. Rests travel with their token ids, in pools of bounded
size that are packed independently; whole windows travel without.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.common import stored, text_blocks
from cartwheel.llm.tokens import read_definition, word_encoder

#: Context sizes: each divides the next.
WINDOWS = (256, 512, 1024, 2048)
#: Pieces in a pool on average: at most 64 MB of token ids.
POOL_PIECES = 8_000
#: Longest windows' worth of tokens in a step group.
STEP_WINDOWS = 64

_PIECES = "start long, length long, ids_crc32 long, doc_tokens long"


def cut_documents(docs: DataFrame, tokenizer: str, end_id: int, longest: int) -> DataFrame:
    """(doc_id, start, length, ids_crc32, doc_tokens, ids): whole windows and the rest of each text.

    ``end_id`` follows the ids of each text; null texts are empty. ``ids`` are
    little-endian 32-bit integers, and null for whole windows."""
    definition = docs.sparkSession.sparkContext.broadcast(read_definition(tokenizer))  # one vocabulary file
    id_type = docs.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "ids"]
    types = [pa.int64()] * 4 + [pa.binary()]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(definition.value)
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for first, texts in text_blocks(batch.column(1)):
                rows, pieces = [], []
                for row, ids in enumerate(encoder.encode(texts), first):
                    data, total = ids.astype("<u4").tobytes() + end, len(ids) + 1
                    for start in range(0, total, longest):
                        part = data[4 * start : 4 * (start + longest)]
                        size = len(part) // 4
                        rows.append(row)
                        pieces.append((start, size, crc32(part), total, None if size == longest else part))
                columns = [pa.array(c, t) for c, t in zip(zip(*pieces), types)]
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows)), *columns], names)

    return docs.select("doc_id", "text").mapInArrow(cut, f"doc_id {id_type}, {_PIECES}, ids binary")


def fill_windows(lengths: Sequence[int], windows: Sequence[int] = WINDOWS) -> tuple[list[tuple[int, int, int, int, int]], list[int]]:
    """Places (piece, start in it, length, window, offset) and the size of each window.

    No piece may be longer than the longest window."""
    longest = max(windows)
    stock = np.zeros(longest + 1, np.int64)  # how many pieces of each length are left
    pieces: list[list[tuple[int, int]]] = [[] for _ in range(longest + 1)]  # (piece, start) by length
    for i in sorted(range(len(lengths)), reverse=True):
        pieces[lengths[i]].append((i, 0))
        stock[lengths[i]] += 1
    places, sizes = [], []

    def put(length: int, offset: int, most: int) -> int:
        """Place up to ``most`` tokens of a piece; what is cut off goes back. Returns the next offset."""
        piece, start = pieces[length].pop()
        stock[length] -= 1
        if length > most:
            pieces[length - most].append((piece, start + most))
            stock[length - most] += 1
            length = most
        places.append((piece, start, length, len(sizes), offset))
        return offset + length

    top = longest
    while True:
        while top and not stock[top]:
            top -= 1
        if not top:
            return places, sizes
        size = min(w for w in windows if w >= top)
        used = put(top, 0, size)
        while gap := size - used:
            fitting = np.flatnonzero(stock[: gap + 1])
            if len(fitting) and fitting[-1] < gap:
                partner = gap - fitting
                pairs = fitting[(stock[partner] > 0) & ((partner != fitting) | (stock[fitting] > 1))]
                if len(pairs):
                    used = put(int(pairs[-1]), used, gap)
                    continue  # its partner fits exactly
            if len(fitting):
                used = put(int(fitting[-1]), used, gap)
                continue
            left = np.flatnonzero(stock)
            if not len(left):
                size = min(w for w in windows if w >= used)
                break
            used = put(int(left[-1]), used, gap)
        sizes.append(size)


def step_groups(sizes: Sequence[int], windows: Sequence[int] = WINDOWS, step_windows: int = STEP_WINDOWS) -> np.ndarray:
    """The step group of each window: dealt in turn, so that groups differ by one longest window at most."""
    longest = max(windows)
    sizes = np.array(sizes, np.int64)
    order = np.argsort(-sizes, kind="stable")
    lane = (np.cumsum(sizes[order]) - sizes[order]) // longest  # windows side by side that make a longest one
    steps = np.empty(len(sizes), np.int64)
    steps[order] = lane % max(1, -(-int(sizes.sum()) // (longest * step_windows)))
    return steps


def pack_tiers(docs: DataFrame, tokenizer: str, end_id: int, windows: Sequence[int] = WINDOWS) -> DataFrame:
    """(doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset, window, step_id): where each piece goes.

    ``start`` is the piece's first token in its document and ``offset`` that in
    its sequence; ``window`` is the sequence's context size. Every token is in
    exactly one piece. Null texts are empty and have their end id alone. Repeated
    rows and rows without an id are documents of their own; other columns are
    ignored; an empty table gives an empty result."""
    pieces = stored(cut_documents(docs, tokenizer, end_id, max(windows)), "context_tiers")
    pools = max(1, -(-pieces.count() // POOL_PIECES))
    # Repeated rows must not gather in one pool, so the place in the file counts too.
    pieces = pieces.withColumn("pool", F.pmod(F.xxhash64("doc_id", "start", F.monotonically_increasing_id()), F.lit(pools)))
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "start", "ids_crc32"], ignore_index=True)
        places, sizes = fill_windows(rows["length"].tolist(), windows)
        piece, start, length, window, offset = np.array(places, np.int64).T
        out = rows.iloc[piece].reset_index(drop=True)
        for i in np.flatnonzero(length != out["length"]).tolist():
            out.at[i, "ids_crc32"] = crc32(out.at[i, "ids"][4 * start[i] : 4 * (start[i] + length[i])])
        pool = out["pool"] * 2**32
        steps = step_groups(sizes, windows)
        out = out.assign(start=out["start"] + start, length=length, sequence_id=pool + window, offset=offset)
        out = out.assign(window=np.array(sizes, np.int64)[window], step_id=pool + steps[window])
        return out[["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "window", "step_id"]]

    return pieces.groupBy("pool").applyInPandas(
        pack, f"doc_id {id_type}, {_PIECES}, sequence_id long, offset long, window long, step_id long"
    )
