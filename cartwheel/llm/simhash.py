"""Near-duplicates by SimHash fingerprints.

A fingerprint has 64 bits; each is the majority of that bit over the hashes of
a text's word shingles. Two texts are linked if their fingerprints differ in at
most two bits.

Links are found by the general pigeonhole principle. The bits are dealt into
parts, bits that go together into the same part, and each part gets its own
threshold: over all parts, (threshold + 1) sums to the distance plus one, so
any linked pair must agree in some part up to its threshold. Thresholds may
differ, and a part may be left out; a dynamic program picks the split that a
sample of fingerprints says gives the fewest rows to compare.

Within a bucket, comparing costs a row as many steps as the bucket has members.
From 65 members on it is cheaper to list every value one bit away, since two
fingerprints differ in at most two bits exactly if they share such a value (or
one is such a value of the other). Those lists have at most 65 members each, so
no group of near-copies, however large, is ever paired with itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.common import stored, text_blocks
from cartwheel.llm.components import connected_components

BITS = 64
SEED = 42
PARTS = 3
#: Members from which a bucket is searched by neighbouring values.
CROWD = 64
DISTANCE = 2
#: Fingerprints from which the parts and thresholds are chosen. All are indexed.
SAMPLE = 20_000


def simhash(texts: list[bytes], shingle: int = 3) -> np.ndarray:
    """Fingerprints of UTF-8 texts, as signed 64-bit integers.

    A-Z count as a-z; words are split at ASCII white space; shingles that repeat
    count each time. A text with fewer words than a shingle is one shingle; a
    text without words has fingerprint zero."""
    digest = xxhash.xxh64_intdigest
    hashes: list[int] = []
    starts = []
    for text in texts:
        starts.append(len(hashes))
        split = text.lower().split()
        joined = b" ".join(split)
        if len(split) <= shingle:
            hashes.append(digest(joined, SEED) if split else 0)
            continue
        ends = np.cumsum([len(w) + 1 for w in split]).tolist()
        firsts = [0, *ends]
        hashes += [digest(joined[a : b - 1], SEED) for a, b in zip(firsts, ends[shingle - 1 :])]
    starts.append(len(hashes))
    packed = np.array(hashes, dtype=">u8").view(np.uint8).reshape(-1, 8)
    counts = np.stack([_bit_counts(packed[a:b]) for a, b in zip(starts, starts[1:])])
    majority = 2 * counts > np.diff(starts)[:, None]
    return np.packbits(majority, axis=1).view(">i8").ravel().astype(np.int64)


def _bit_counts(packed: np.ndarray) -> np.ndarray:
    """How many hashes have each bit set: summed as bytes, 255 hashes at a time."""
    parts = (np.unpackbits(packed[i : i + 255], axis=1) for i in range(0, len(packed), 255))
    return sum(np.add.reduce(part, axis=0, dtype=np.uint8).astype(np.int64) for part in parts)


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """(doc_id, fingerprint) for every row; a null text counts as empty."""
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [simhash(texts, shingle) for _, texts in text_blocks(batch.column(1))]
            if parts:
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate(parts))], ["doc_id", "fingerprint"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, fingerprint bigint")


def group_bits(bits: np.ndarray, parts: int) -> list[list[int]]:
    """Deal the bit columns into ``parts`` groups of nearly equal size, each
    grown from one bit by adding the bit most correlated with the group."""
    centred = bits - bits.mean(0)
    scale = np.sqrt((centred**2).sum(0)) + 1e-9
    likeness = np.abs(centred.T @ centred / np.outer(scale, scale))
    left, groups = set(range(bits.shape[1])), []
    for k in range(parts, 0, -1):
        size = len(left) // k
        group = [min(left, key=lambda b: (likeness[b, sorted(left)].sum(), b))]
        left.remove(group[0])
        while len(group) < size:
            best = max(left, key=lambda b: (likeness[b, group].sum(), -b))
            group.append(best)
            left.remove(best)
        groups.append(sorted(group))
    return groups


def share_thresholds(cost: list[list[float]], distance: int) -> list[int]:
    """Thresholds (-1 leaves a part out) of least total cost whose (t + 1) sum to
    ``distance`` + 1; ``cost[i][t]`` is the cost of threshold t in part i."""
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for part in cost:
        step: dict[int, tuple[float, list[int]]] = {}
        for spent, (total, chosen) in best.items():
            for t in range(-1, min(distance - spent, len(part) - 1) + 1):
                option = (total + (part[t] if t >= 0 else 0.0), [*chosen, t])
                step[spent + t + 1] = min(step.get(spent + t + 1, option), option)
        best = step
    return best[distance + 1][1]


def plan_index(sample: np.ndarray, total: int) -> list[tuple[int, int, list[int]]]:
    """(mask, threshold, bits) of each part in use, for ``total`` fingerprints."""
    bits = np.unpackbits(sample.astype(">i8").view(np.uint8).reshape(-1, 8), axis=1)[:, ::-1].astype(np.float32)
    groups = group_bits(bits, PARTS)
    costs = []
    for group in groups:
        values, n = np.unique(sample & np.int64(_signed(sum(1 << b for b in group))), return_counts=True)
        count = dict(zip(values.tolist(), n.tolist()))
        same = sum(c * c for c in n.tolist()) / len(sample) ** 2
        near = sum(c * count.get(v ^ _signed(1 << b), 0) for v, c in count.items() for b in group) / len(sample) ** 2
        costs.append([1 + same * total, 1 + len(group) + (same + near) * total])
    chosen = share_thresholds(costs, DISTANCE)
    return [(_signed(sum(1 << b for b in g)), t, g) for g, t in zip(groups, chosen) if t >= 0]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _flips(value: Column, bits: list[int]) -> Column:
    """The value itself and each value that differs in one of ``bits``."""
    return F.array(value, *[value.bitwiseXOR(F.lit(_signed(1 << b))) for b in bits])


def fingerprint_links(prints: DataFrame) -> DataFrame:
    """Links (a, b) that join all fingerprints within the distance.

    ``prints`` has distinct fingerprints and the id that stands for each. Pairs
    in small buckets are linked directly; in large ones, each member is linked
    to the smallest id among those that share a value one bit away. The links
    have the same connected components as the full set of pairs."""
    total = prints.count()
    if total < 2:
        return prints.select(F.col("id").alias("a"), F.col("id").alias("b")).limit(0)
    rows = prints.orderBy(F.xxhash64("fingerprint")).select("fingerprint").limit(SAMPLE).collect()
    parts = plan_index(np.array([r[0] for r in rows], dtype=np.int64), total)
    value = F.col("fingerprint")
    keys = [F.struct(F.lit(i).alias("part"), value.bitwiseAND(F.lit(mask)).alias("key")) for i, (mask, _, _) in enumerate(parts)]
    rows = stored(prints.select("id", "fingerprint", F.inline(F.array(*keys))), "simhash")
    crowded = rows.groupBy("part", "key").count().filter(F.col("count") > CROWD).select("part", "key")
    crowded = stored(crowded, "simhash")
    # A part with threshold 1 is asked for its own value and all values one bit away.
    asked = F.array(*[_flips(F.col("key"), bits if t else []) for _, t, bits in parts])
    asks = rows.select(
        F.col("id").alias("b"), F.col("fingerprint").alias("other"), "part", F.explode(asked[F.col("part")]).alias("key")
    )
    pairs = (
        rows.join(crowded, ["part", "key"], "left_anti")
        .join(asks, ["part", "key"])
        .filter((F.col("id") != F.col("b")) & (F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other"))) <= DISTANCE))
        .select(F.col("id").alias("a"), "b")
    )
    busy = asks.join(crowded, ["part", "key"], "left_semi").select("b", "other").distinct()
    near = busy.select("b", F.explode(_flips(F.col("other"), list(range(BITS)))).alias("near"))
    stars = near.groupBy("near").agg(F.min("b").alias("a"), F.collect_set("b").alias("all")).filter("size(all) > 1")
    return pairs.union(stars.select("a", F.explode("all").alias("b"))).filter("a <> b")


def near_duplicates(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs``.

    component_id is the smallest doc_id that links reach, the row's own id
    included. Empty and null texts share fingerprint zero and are linked like
    any others. Equal fingerprints are handled once, so groups of copies cost no
    more than one text. Rows without an id take the component of their
    fingerprint; it is null if no row with an id shares it or is linked."""
    each = stored(fingerprints(docs, shingle), "simhash")
    prints = stored(each.filter("doc_id IS NOT NULL").groupBy("fingerprint").agg(F.min("doc_id").alias("id")), "simhash")
    groups = connected_components(fingerprint_links(prints))
    named = prints.join(groups, prints["id"] == groups["node"], "left").select(
        "fingerprint", F.coalesce("component", "id").alias("component_id")
    )
    return each.join(named, "fingerprint", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the smallest id.

    All columns pass through. Rows without an id stay; rows that share an id
    stay or go together."""
    later = near_duplicates(docs, shingle).filter("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(stored(later, "simhash"), "doc_id", "left_anti").select(docs.columns)
