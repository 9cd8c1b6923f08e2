"""Quality rules: text statistics and the perplexity of a character model.

The model is a modified Kneser-Ney model over byte 5-grams of lower-cased text.
Spark counts the 5-grams of the whole corpus; tasks count their own blocks
first, so what is shuffled is distinct n-grams, not text. Lower orders count in
how many contexts an n-gram occurs, as Kneser-Ney asks.

Texts are scored with every counted n-gram. Those with at least ``COMMON`` of all
positions go to every task, as sorted arrays of hashes with their
log-probabilities, entered through a table of the leading bits; whatever the size
of the corpus, at most 1 / COMMON n-grams can reach that share. A text's other
n-grams are few, and none is frequent: they are joined with the model's table.

A language's documents are kept between a lower and an upper perplexity, set by
the quartiles of that language: repetitive text lies below, noise above.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.llm.common import stored, text_blocks

ORDER = 5
#: Share of all positions from which on tasks hold an n-gram's probability themselves.
COMMON = 1e-6
#: Quartile distances beyond the quartiles at which a language's bands end. Noise
#: begins sooner above than repetitive text does below, where sound texts lie, too.
LOW_BAND, HIGH_BAND = 3.0, 2.0
_PLAIN = bytes(c + 32 if 65 <= c <= 90 else 32 if c in (9, 10, 11, 12, 13) else c for c in range(256))
_MIX = np.uint64(0x9E3779B97F4A7C15)
_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_BLANKS = np.isin(np.arange(256), list(b" \t\n\x0b\x0c\r"))


def byte_grams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The 5-grams of all texts, first byte lowest, and where each text's begin
    (with the total last). None crosses from one text to the next."""
    sizes = np.array([max(0, len(t) - ORDER + 1) for t in texts])
    data = np.frombuffer(b"".join(texts).translate(_PLAIN), dtype=np.uint8)
    lengths = np.array([len(t) for t in texts])
    value = np.zeros(max(0, len(data) - ORDER + 1), dtype=np.uint64)
    for k in range(ORDER):
        value |= data[k : k + len(value)].astype(np.uint64) << np.uint64(8 * k)
    ends = np.cumsum(lengths)
    inside = np.ones(len(value), dtype=bool)
    for end in ends[:-1].tolist():
        inside[max(0, end - ORDER + 1) : end] = False
    return value[inside], np.concatenate([[0], np.cumsum(sizes)])


def count_grams(docs: DataFrame) -> DataFrame:
    """(gram, n): how often each byte 5-gram occurs in the texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def merged() -> tuple[np.ndarray, np.ndarray]:
            grams, n = (np.concatenate(x) for x in zip(*held))
            order = np.argsort(grams, kind="stable")
            grams, n = grams[order], n[order]
            first = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1]]))
            return grams[first], np.add.reduceat(n, first)

        def out(grams: np.ndarray, n: np.ndarray) -> Iterator[pa.RecordBatch]:
            for i in range(0, len(grams), 1 << 16):
                part = slice(i, i + (1 << 16))
                yield pa.RecordBatch.from_arrays([pa.array(grams[part].astype(np.int64)), pa.array(n[part])], ["gram", "n"])

        for batch in batches:
            for _, texts in text_blocks(batch.column(0), 1 << 22):
                grams, _ = byte_grams(texts)
                if len(grams):
                    held.append(np.unique(grams, return_counts=True))
                if len(held) >= 8:
                    held = [merged()]
                    if len(held[0][0]) > 4_000_000:  # hand on what has gathered and go on
                        yield from out(*held.pop())
        if held:
            yield from out(*merged())

    return docs.select("text").mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))


@dataclass
class HashArrays:
    """Values by 64-bit key: keys are hashed and sorted, and a table of their
    leading bits says where to begin."""

    hashes: np.ndarray
    values: np.ndarray
    first: np.ndarray
    shift: np.uint64
    steps: int

    @classmethod
    def of(cls, keys: np.ndarray, values: np.ndarray) -> "HashArrays":
        hashes = keys.astype(np.uint64) * _MIX  # odd factor: no two keys collide
        order = np.argsort(hashes)
        bits = max(1, int(len(keys)).bit_length())
        shift = np.uint64(64 - bits)
        first = np.searchsorted(hashes[order] >> shift, np.arange((1 << bits) + 1, dtype=np.uint64)).astype(np.int32)
        padded = np.concatenate([hashes[order], np.zeros(1, np.uint64)])
        return cls(padded, np.concatenate([values[order], [np.nan]]).astype(np.float32), first, shift, int(np.diff(first).max(initial=0)))

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The value of each key; NaN where there is none."""
        hashes = keys * _MIX
        at = self.first.take((hashes >> self.shift).view(np.int64))
        found = np.where(self.hashes.take(at) == hashes, self.values.take(at), np.float32(np.nan))
        left = np.flatnonzero(np.isnan(found))
        for step in range(1, self.steps):
            if not len(left):
                break
            place = np.minimum(at[left] + step, len(self.hashes) - 1)
            hit = self.hashes[place] == hashes[left]
            found[left[hit]] = self.values[place[hit]]
            left = left[~hit]
        return found


def gram_probabilities(counts: DataFrame) -> DataFrame:
    """(gram, n, log_p) for every counted 5-gram: the natural log of its last
    byte's probability after the four before, by modified Kneser-Ney smoothing.

    Discounts come from how many n-grams occur once to four times; where a
    corpus is too small to tell, one half is taken. No context has more than 256
    n-grams, so no key of the windows and joins here is a hot one. An empty table
    gives an empty one."""
    tables = [stored(counts, "perplexity")]
    for _ in range(ORDER - 1):
        shorter = tables[-1].groupBy(F.shiftrightunsigned("gram", 8).alias("gram")).agg(F.count("*").alias("n"))
        tables.append(stored(shorter, "perplexity"))
    lower = None
    for order, table in enumerate(reversed(tables), 1):
        one, two, three, four = table.agg(*[F.count_if(F.col("n") == k) for k in (1, 2, 3, 4)]).first()
        base = one / (one + 2 * two) if one and two else 0.5
        steps = [k - (k + 1) * base * b / a if a and b else 0.5 for k, a, b in ((1, one, two), (2, two, three), (3, three, four))]
        first, second, more = (min(max(step, 0.0), most) for step, most in zip(steps, (0.95, 1.9, 2.9)))
        discount = F.when(F.col("n") == 1, first).when(F.col("n") == 2, second).otherwise(more)
        context = Window.partitionBy(F.col("gram").bitwiseAND(F.lit((1 << 8 * (order - 1)) - 1)))
        parts = table.select(
            "gram", "n", (F.col("n") - discount).alias("own"), F.sum(discount).over(context).alias("left"), F.sum("n").over(context).alias("total")
        )
        if lower is None:
            parts = parts.withColumn("below", F.lit(1 / 256))
        else:
            parts = parts.join(lower, F.shiftrightunsigned("gram", 8) == F.col("ending"))
        chance = (F.col("own") + F.col("left") * F.col("below")) / F.col("total")
        lower = parts.select(F.col("gram").alias("ending"), chance.alias("below"), "n")
        if order < ORDER:
            lower = lower.drop("n")
    return stored(lower.select(F.col("ending").alias("gram"), "n", F.log("below").alias("log_p")), "perplexity")


def repeated_window_words(words: list[bytes], window: int = 3) -> int:
    """Words inside windows that occur at least twice, the first time included."""
    runs = list(zip(*(words[k:] for k in range(window))))
    if len(set(runs)) == len(runs):
        return 0
    seen: dict[tuple, int] = {}
    again = set()
    for i, run in enumerate(runs):
        if run in seen:
            again.update((seen[run], i))
        else:
            seen[run] = i
    return len({i + k for i in again for k in range(window)})


def text_statistics(texts: list[bytes]) -> list[np.ndarray]:
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of each text."""
    data = np.frombuffer(b"".join(texts) + b" ", dtype=np.uint8)
    ends = np.cumsum([len(t) for t in texts])
    chars = ((data & 0xC0) != 0x80) & ~_BLANKS[data]
    sums = [np.concatenate([[0], np.cumsum(x)])[np.concatenate([[0], ends])] for x in (chars, _SYMBOLS[data])]
    words, lines, repeats = [], [], []
    for text in texts:
        split = text.split()
        words.append(len(split))
        repeats.append(repeated_window_words(split))
        full = [line for line in text.split(b"\n") if line and not line.isspace()]
        lines.append(len(full) - len(set(full)))
    return [np.array(words), np.diff(sums[0]), np.diff(sums[1]), np.array(lines), np.array(repeats)]


def judge_quality(docs: DataFrame, low_band: float = LOW_BAND, high_band: float = HIGH_BAND) -> DataFrame:
    """Statistics, base rules and the perplexity verdict for every row of ``docs``
    (doc_id, text, lang).

    A text fails the base rules with under 50 words, or with over half of its
    words in repeated three-word windows. Of the rest, those are kept whose
    log-perplexity lies at most ``low_band`` quartile distances below their
    language's lower quartile and ``high_band`` above the upper one; documents of a
    language that are all alike are all kept. Null texts count as empty and fail; a
    null language is a language of its own; repeated rows are judged alike."""
    model = gram_probabilities(count_grams(docs))
    positions = model.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    common = model.filter(F.col("n") >= COMMON * positions).select("gram", "log_p").toArrow()  # at most 1 / COMMON rows
    arrays = docs.sparkSession.sparkContext.broadcast(HashArrays.of(*(c.to_numpy() for c in common.columns)))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in text_blocks(batch.column(1)):
                grams, starts = byte_grams(texts)
                found = arrays.value.find(grams)
                rare = np.flatnonzero(np.isnan(found))
                sums = np.concatenate([[0], np.cumsum(np.nan_to_num(found), dtype=np.float64)])
                lists = pa.ListArray.from_arrays(np.searchsorted(rare, starts).astype(np.int32), pa.array(grams[rare].astype(np.int64)))
                keys = [batch.column(k).slice(start, len(texts)) for k in (0, 2, 3)]
                figures = [pa.array(x.astype(np.int64)) for x in (*text_statistics(texts), np.diff(starts))]
                columns = [*keys, *figures, pa.array(np.diff(sums[starts])), lists]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lang", "row", *names, "size", "log_p", "rare"])

    rows = docs.select("doc_id", "text", F.col("lang").cast("string").alias("lang"), F.monotonically_increasing_id().alias("row"))
    longs = ", ".join(f"{n} long" for n in (*names, "size"))
    read = stored(rows.mapInArrow(score, f"doc_id {id_type}, lang string, row long, {longs}, log_p double, rare array<long>"), "perplexity")
    rare = read.select("row", F.explode("rare").alias("gram")).join(model.select("gram", F.col("log_p").alias("rest")), "gram")
    scored = read.drop("rare").join(rare.groupBy("row").agg(F.sum("rest").alias("rest")), "row", "left")
    surprise = -(F.col("log_p") + F.coalesce("rest", F.lit(0.0))) / F.greatest("size", F.lit(1))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    scored = stored(scored.select("doc_id", "lang", *names, surprise.alias("surprise"), failed.alias("base_failed")), "perplexity")
    quartiles = scored.filter("NOT base_failed").groupBy("lang").agg(F.percentile_approx("surprise", [0.25, 0.75], 10_000).alias("q"))
    below, above = (band * (F.col("q")[1] - F.col("q")[0]) + 1e-9 for band in (low_band, high_band))
    bands = quartiles.select(F.col("lang").alias("of"), (F.col("q")[0] - below).alias("low"), (F.col("q")[1] + above).alias("high"))
    joined = scored.join(bands, F.col("lang").eqNullSafe(F.col("of")), "left")
    within = F.col("surprise").between(F.col("low"), F.col("high"))
    return joined.select(
        "doc_id", *names, "base_failed", (~F.col("base_failed") & F.coalesce(within, F.lit(False))).alias("kept"),
        F.exp("surprise").alias("perplexity"), "lang",
    )
