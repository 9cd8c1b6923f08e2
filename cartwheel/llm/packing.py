"""Packing documents into training sequences of several permitted lengths.

Texts longer than the longest sequence are cut into pieces. Pieces are packed
best-fit, longest first: a piece goes into the open sequence with the least
room that still holds it. If none does, a sequence opens, of the length that
costs least for each token it can expect to hold; the lengths compete for every
opening. When all pieces are placed, each sequence shrinks to the shortest
permitted length that holds its contents.

Only (id, start, length) rows are shuffled, never texts. They are dealt by hash
into pools of bounded size that are packed independently.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.common import stored, text_blocks
from cartwheel.llm.tokens import read_definition, word_encoder

CAPACITIES = (512, 1024, 2048, 4096, 8192)
#: Pieces that one pool holds on average. Pools this size leave well under 1 % of room.
POOL_PIECES = 20_000
#: Cost of a sequence, in tokens, besides its length; and the length at which
#: attention costs as much again as everything else.
OPENING, ATTENTION = 64, 16_384


def token_lengths(docs: DataFrame, tokenizer: str) -> DataFrame:
    """(doc_id, length): tokens of each whole text and one for its end."""
    definition = docs.sparkSession.sparkContext.broadcast(read_definition(tokenizer))
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(definition.value)
        for batch in batches:
            sizes = [encoder.lengths(texts) + 1 for _, texts in text_blocks(batch.column(1))]
            if sizes:
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate(sizes))], ["doc_id", "length"])

    return docs.select("doc_id", "text").mapInArrow(measure, f"doc_id {id_type}, length long")


def sequence_cost(capacity: int) -> float:
    return OPENING + capacity * (1 + capacity / ATTENTION)


def best_fit(lengths: Sequence[int], capacities: Sequence[int] = CAPACITIES) -> tuple[list[int], list[int]]:
    """The sequence of each piece, and the final capacity of each sequence.

    Pieces of equal length keep their order. No piece may exceed the largest
    capacity."""
    sizes = sorted(capacities)
    order = sorted(range(len(lengths)), key=lambda i: -lengths[i])
    left = sum(lengths)
    room: list[tuple[int, int]] = []  # (free tokens, sequence), ascending
    home, used = [0] * len(lengths), []
    for i in order:
        size = lengths[i]
        at = bisect_left(room, (size, -1))
        if at < len(room):
            free, sequence = room.pop(at)
        else:
            # What is yet to come can fill a new sequence, but no more than that.
            fitting = [c for c in sizes if c >= size]
            free = min(fitting, key=lambda c: (sequence_cost(c) / min(c, left), c))
            sequence = len(used)
            used.append(0)
        home[i] = sequence
        used[sequence] += size
        left -= size
        if free > size:
            insort(room, (free - size, sequence))
    return home, [sizes[bisect_left(sizes, u)] for u in used]


def pack_documents(lengths: DataFrame, capacities: Sequence[int] = CAPACITIES) -> DataFrame:
    """(pool, sequence, capacity, position, doc_id, start, length): where each
    piece of each document (doc_id, length) goes.

    ``sequence`` counts within its pool, ``position`` is the piece's first token
    in the sequence, ``start`` its first token in the document. Every token is
    in exactly one sequence. Null and non-positive lengths have no tokens and no
    row; repeated rows and rows without an id are packed as documents of their own."""
    longest = max(capacities)
    first = F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(longest).cast("long")))
    pieces = lengths.filter("length > 0").select("doc_id", F.col("length").alias("whole"), first.alias("start"))
    pieces = stored(pieces.select("doc_id", "start", F.least(F.col("whole") - F.col("start"), F.lit(longest)).alias("length")), "packing")
    pools = max(1, -(-pieces.count() // POOL_PIECES))
    # Repeated rows must not gather in one pool, so the place in the file counts too.
    spread = F.xxhash64("doc_id", "start", F.monotonically_increasing_id())
    pieces = pieces.withColumn("pool", F.pmod(spread, F.lit(pools)))

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "doc_id", "start"], ascending=[False, True, True], ignore_index=True)
        home, sizes = best_fit(rows["length"].tolist(), capacities)
        rows["sequence"] = home
        rows["capacity"] = np.array(sizes)[home]
        rows["position"] = rows.groupby("sequence")["length"].cumsum() - rows["length"]
        return rows[["pool", "sequence", "capacity", "position", "doc_id", "start", "length"]]

    id_type = lengths.schema["doc_id"].dataType.simpleString()
    schema = f"pool long, sequence long, capacity long, position long, doc_id {id_type}, start long, length long"
    return pieces.groupBy("pool").applyInPandas(pack, schema)
