"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.session import run_folder

#: Whitespace that separates words everywhere in this subpackage.
SPACE = r"[\x20\x09-\x0D]+"
#: Texts are handed to NumPy in blocks of about this many bytes, so that the
#: temporary arrays of a task stay small; a longer text is a block of its own.
BLOCK_BYTES = 1 << 19


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back.

    Cuts the lineage: later steps read the files, also after executors are lost."""
    spark: SparkSession = df.sparkSession
    path = f"{run_folder(spark, job)}/table"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def words(text: Column) -> Column:
    """The words of a text, without the empty strings that splitting leaves; null gives none."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), SPACE), lambda w: w != "")


def text_blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """(first row, texts as UTF-8) for runs of rows of about ``limit`` bytes; null is empty."""
    block: list[bytes] = []
    start = size = 0
    for i, value in enumerate(column.cast(pa.large_binary())):
        data = value.as_py() or b""
        if block and size + len(data) > limit:
            yield start, block
            block, start, size = [], i, 0
        block.append(data)
        size += len(data)
    if block:
        yield start, block
