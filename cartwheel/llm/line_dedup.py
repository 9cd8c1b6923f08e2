"""Repeated multi-line passages removed from texts.

A text is cut into chunks of lines at places its content chooses: a rolling
hash covers each line and the one before, and a chunk begins where that hash is
smaller than those beside it. The places depend on the lines around them alone,
so a long passage is cut alike wherever it stands and however many lines precede
it, and no chunk but that of a one-line text is a single line.

Chunks find the bulk of what is repeated with few rows. Short passages and the
ends of long ones needn't fill a chunk, so every two neighbouring lines outside
the repeated chunks are looked up as well. Together they cover any passage of
two lines or more from its first line to its last.

What occurs more than once in the corpus is compared byte by byte with its first
occurrence. Matches with neighbouring lines of one source are one passage, and only
passages of some size are removed: pairs of short lines, such as closing brackets or
greetings, recur everywhere and are no copies. The first place of a line is never
removed, since whatever holds it there is new as well. All of it is built-in
Spark SQL; between the steps only hashes and places are shuffled, and the texts
that hold repeated lines.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.llm.common import stored

#: Characters, without white space, from which on a repeated passage is removed: about 20 words.
LEAST_CHARS = 100
#: Lines of a passage that may have their first occurrence elsewhere, between two that don't.
GAP = 2


def _with_lines(text: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of the text's lines, which are split once."""
    return F.transform(F.array(F.split(F.coalesce(text, F.lit("")), "\n")), use)[0]


def _piece(lines: Column, line: Column, end: Column) -> Column:
    """The lines from ``line`` to before ``end``, with both numbers."""
    return F.struct(line.alias("line"), end.alias("end"), F.array_join(F.slice(lines, line + 1, end - line), "\n").alias("piece"))


def line_chunks(text: Column) -> Column:
    """The text's chunks as an array of strings; joined by line breaks they give the text."""
    return _chunks(text)["piece"]


def _chunks(text: Column) -> Column:
    def cut(lines: Column) -> Column:
        hashes = F.transform(lines, lambda line: F.xxhash64(line))
        rolling = F.zip_with(hashes, F.slice(hashes, 2, F.size(hashes)), lambda a, b: F.xxhash64(a, b))
        return F.transform(F.array(rolling), lambda r: _slices(lines, r))[0]

    return _with_lines(text, cut)


def _slices(lines: Column, rolling: Column) -> Column:
    """Chunks of ``lines``; ``rolling[i]`` is the hash of lines i and i + 1."""
    n = F.size(lines)
    inner = F.when(n >= 4, F.sequence(F.lit(2), n - 2)).otherwise(F.array().cast("array<int>"))
    # A chunk begins at line i if the hash of lines i - 1 and i is a local minimum.
    starts = F.filter(inner, lambda i: (rolling[i - 1] < rolling[i - 2]) & (rolling[i - 1] < rolling[i]))
    first, last = F.concat(F.array(F.lit(0)), starts), F.concat(starts, F.array(n))
    return F.zip_with(first, last, lambda a, b: _piece(lines, a, b))


def _line_pairs(text: Column) -> Column:
    """Every line that isn't blank with the next such line and the blank ones between."""

    def pair(lines: Column) -> Column:
        full = F.filter(F.sequence(F.lit(0), F.size(lines) - 1), lambda i: lines[i].rlike(r"\S"))
        return F.transform(F.array(full), lambda f: F.transform(F.slice(f, 2, F.size(f)), lambda b, k: _piece(lines, f[k], b + 1)))[0]

    return _with_lines(text, pair)


def drop_repeated_chunks(docs: DataFrame) -> DataFrame:
    """``docs`` with the repeated passages of two lines or more and at least
    ``LEAST_CHARS`` characters taken out of ``text``.

    The first occurrence, by doc_id and then by place in the text, stays. Every
    row stays, too: a text of which nothing is left becomes empty. Single lines,
    also with blank ones beside them, and blank lines alone are never removed. Null texts stay null. Rows
    without an id keep their text and don't count; rows that share an id and a
    text count as one document. The other columns pass through."""
    key = ["id", "version"]
    place = F.struct(*key, "line")
    texts = docs.select(F.col("doc_id").alias("id"), F.xxhash64("text").alias("version"), "text").filter("id IS NOT NULL")

    def places(pieces: Column) -> DataFrame:
        found = texts.select(*key, F.inline(pieces)).filter(F.col("piece").rlike(r"^\s*+\S[^\n]*+\n\s*+\S"))
        return found.select(*key, "line", "end", F.xxhash64("piece").alias("hash"))

    def repeated(found: DataFrame) -> DataFrame:
        found = stored(found, "line_dedup")
        firsts = found.groupBy("hash").agg(F.min(place).alias("first"), F.max(place).alias("last")).filter("first < last")
        return stored(found.join(firsts.select("hash", "first"), "hash").select(*key, "line", "end", (place > F.col("first")).alias("later")), "line_dedup")

    chunks = repeated(places(_chunks(F.col("text"))))
    # Pairs within a later copy of a chunk go with it.
    inner = chunks.filter("later").select(*key, F.explode(F.sequence("line", F.col("end") - 2)).alias("line"), F.col("end").alias("stop"))
    pairs = places(_line_pairs(F.col("text"))).alias("p")
    within = [F.col(f"p.{c}") == F.col(f"i.{c}") for c in (*key, "line")]
    pairs = repeated(pairs.join(inner.alias("i"), [*within, F.col("p.end") <= F.col("i.stop")], "left_anti"))

    # The bytes of what is repeated: each piece is compared with the first of its hash.
    span = F.struct("line", "end")
    wanted = chunks.union(pairs).groupBy(*key).agg(F.collect_set(span).alias("spans"))
    # Both tables grow with the corpus, so neither is broadcast.
    pieces = F.concat(_chunks(F.col("text")), _line_pairs(F.col("text")))
    copies = texts.join(wanted.hint("merge"), key).select(*key, "spans", F.inline(pieces)).filter(F.array_contains("spans", span))
    copies = stored(copies.select(*key, "line", "end", "piece", F.xxhash64("piece").alias("hash")), "line_dedup")
    models = copies.groupBy("hash").agg(F.min(place).alias("first"), F.min_by("piece", place).alias("model"))
    later = copies.join(models, "hash").filter((place > F.col("first")) & (F.col("piece") == F.col("model")))
    # Lines that follow each other here and in the source make a passage.
    lines = later.select(*key, "line", "first", F.posexplode(F.split("piece", "\n")).alias("k", "text"))
    source = [F.col("first.id").alias("from_id"), F.col("first.version").alias("from_version"), (F.col("first.line") - F.col("line")).alias("shift")]
    chars = F.length(F.regexp_replace("text", r"\s+", "")).alias("chars")
    lines = lines.select(*key, *source, (F.col("line") + F.col("k")).alias("line"), chars).distinct()
    group = Window.partitionBy(*key, "from_id", "from_version", "shift").orderBy("line")
    begins = F.coalesce(F.col("line") - F.lag("line").over(group) > GAP + 1, F.lit(True)).cast("int")
    lines = lines.withColumn("begins", begins).withColumn("passage", F.sum("begins").over(group))
    passages = lines.groupBy(*key, "from_id", "from_version", "shift", "passage").agg(
        F.sum("chars").alias("chars"), F.collect_list("line").alias("lines"), F.struct(F.min("line").alias("a"), F.max("line").alias("b")).alias("range")
    )
    found = passages.groupBy(*key).agg(
        F.array_distinct(F.flatten(F.collect_list("lines"))).alias("lines"),
        F.collect_list(F.when(F.col("chars") >= LEAST_CHARS, F.col("range"))).alias("ranges"),
    )
    gone = found.filter(F.size("ranges") > 0).select(
        *key, F.filter("lines", lambda i: F.exists("ranges", lambda r: i.between(r["a"], r["b"]))).alias("gone")
    )
    gone = stored(gone, "line_dedup")

    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    same = (F.col("row.doc_id") == F.col("id")) & (F.xxhash64("row.text") == F.col("version"))
    joined = docs.select(row).join(gone.hint("merge"), same, "left")

    def rest(lines: Column) -> Column:
        left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("gone"))
        return F.array_join(F.transform(left, lambda i: lines[i]), "\n")

    text = F.when(F.col("gone").isNull(), F.col("row.text")).otherwise(_with_lines(F.col("row.text"), rest))
    return joined.select(*[(text if c == "text" else F.col("row")[c]).alias(c) for c in docs.columns])
