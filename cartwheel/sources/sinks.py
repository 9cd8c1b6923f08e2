"""Writers: tables partitioned by store, and versioned snapshots.

No writer replaces files: tables partitioned by store and CSV copies go to a
folder that must be new.

Snapshots (the subscription ledger, incremental state) are never rewritten in
place: each version goes to its own folder, and a version counts only once a
row for it is appended to the table's commit log. A job therefore never
overwrites the folder it reads, and a stop mid-write leaves no half version
visible.

Tables that change a little with each batch are kept as a log of changes: a batch
writes its own rows, and readers merge them by key. Every so many batches the rows
so far are folded into one per key, so what is written follows the changes and not
the size of the table, and readers find few files.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Batches of changes after which they are folded.
FOLD_AFTER = 20

Frames = dict[str, DataFrame]
_COMMITS = "_commits"
_COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("version", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("seq", T.LongType()),
    ]
)


def write_by_store(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write ``df`` partitioned by store to the new folder ``path``."""
    df.write.partitionBy("store").format(fmt).save(path)


def read_by_store(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a table written by ``write_by_store`` with columns in ``schema`` order."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def write_csv(df: DataFrame, path: str) -> None:
    """A CSV copy with a header in a new folder, for exchange with spreadsheet users."""
    df.write.option("header", True).option("escape", '"').csv(path)


def _commits(spark: SparkSession, root: str) -> DataFrame | None:
    try:
        return spark.read.schema(_COMMIT_SCHEMA).parquet(f"{root}/{_COMMITS}")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":  # a damaged log is not an empty one
            raise
        return None


def is_committed(spark: SparkSession, root: str, version: str) -> bool:
    """Whether ``version`` of a snapshot table was written completely."""
    log = _commits(spark, root)
    return log is not None and not log.filter(F.col("version") == version).isEmpty()


def latest_version(spark: SparkSession, root: str, before: str | None = None) -> str | None:
    """The latest committed version, or the latest one strictly before ``before``."""
    log = _commits(spark, root)
    if log is None:
        return None
    earlier = log if before is None else log.filter(F.col("version") < before)
    return earlier.agg(F.max("version")).first()[0]


def _committed_path(spark: SparkSession, root: str, version: str) -> str:
    """Folder of the last committed attempt of ``version``."""
    log = _commits(spark, root)
    last = None if log is None else log.filter(F.col("version") == version).agg(F.max_by("path", "seq")).first()[0]
    if last is None:
        raise FileNotFoundError(f"version {version} not committed under {root}")
    return last


def _version_path(root: str, version: str, attempt: str) -> str:
    return f"{root}/version={version}/attempt={attempt}"


def write_snapshot(df: DataFrame, root: str, version: str) -> str:
    """Write ``df`` as ``version`` of the snapshot table at ``root`` and commit it.

    Each attempt writes to its own folder; the commit row points at the
    attempt that finished. Rewriting a version (rerunning a day) adds a new
    attempt and a newer commit row, which replaces the old one for readers.
    """
    import uuid

    spark = df.sparkSession
    path = _version_path(root, version, uuid.uuid4().hex)
    df.write.mode("errorifexists").parquet(path)
    rows = spark.read.parquet(path).count()
    log = _commits(spark, root)
    seq = 0 if log is None else log.count()
    commit = spark.createDataFrame([(version, path, rows, seq)], _COMMIT_SCHEMA)
    commit.coalesce(1).write.mode("append").parquet(f"{root}/{_COMMITS}")
    return path


def read_snapshot(
    spark: SparkSession, root: str, version: str, schema: T.StructType
) -> DataFrame:
    """Read the last committed attempt of ``version``."""
    path = _committed_path(spark, root, version)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def version_key(n: int) -> str:
    """A batch number as a version name that sorts in numeric order."""
    return f"{n:012d}"


def read_latest(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame | None:
    """The latest committed version of a snapshot table, or None."""
    v = latest_version(spark, root)
    return None if v is None else read_snapshot(spark, root, v, schema)


def write_state(frames: dict[str, DataFrame], root: str, version: str) -> str:
    """Write several state tables as one version and commit them together.

    The tables go into one attempt folder; the single commit row is appended
    only after all of them are written, so a stop leaves either the whole
    version or none of it."""
    import uuid

    first = next(iter(frames.values()))
    spark = first.sparkSession
    path = _version_path(root, version, uuid.uuid4().hex)
    for name, df in frames.items():
        df.write.mode("errorifexists").parquet(f"{path}/{name}")
    log = _commits(spark, root)
    seq = 0 if log is None else log.count()
    commit = spark.createDataFrame([(version, path, len(frames), seq)], _COMMIT_SCHEMA)
    commit.coalesce(1).write.mode("append").parquet(f"{root}/{_COMMITS}")
    return path


def read_state(
    spark: SparkSession, root: str, version: str, name: str, schema: T.StructType | None = None
) -> DataFrame:
    """One table of a committed state version (with its stored schema if none is given)."""
    path = _committed_path(spark, root, version)
    if schema is None:
        return spark.read.parquet(f"{path}/{name}")
    return spark.read.schema(schema).parquet(f"{path}/{name}").select(*schema.fieldNames())


def read_all_states(spark: SparkSession, root: str, name: str, schema: T.StructType) -> DataFrame:
    """One table of all committed state versions together, the last attempt of each."""
    log = _commits(spark, root)
    if log is None:
        return spark.createDataFrame([], schema)
    attempt = r"/attempt=([0-9a-f]+)"
    last = log.groupBy("version").agg(F.max_by("path", "seq").alias("path"))
    rows = spark.read.schema(schema).parquet(f"{root}/version=*/attempt=*/{name}")
    rows = rows.withColumn("_attempt", F.regexp_extract(F.col("_metadata.file_path"), attempt, 1))
    committed = last.select(F.regexp_extract("path", attempt, 1).alias("_attempt"))
    return rows.join(committed, "_attempt", "left_semi").select(*schema.fieldNames())


def _committed_after(spark: SparkSession, root: str, after: str | None, upto: str | None) -> list[str]:
    """Folders of the versions beyond ``after`` up to ``upto``, the last attempt of each."""
    log = _commits(spark, root)
    if log is None:
        return []
    late = log.filter((F.col("version") > F.lit(after or "")) & (F.lit(upto).isNull() | (F.col("version") <= F.lit(upto))))
    return [r["path"] for r in late.groupBy("version").agg(F.max_by("path", "seq").alias("path")).collect()]


def _changes(spark: SparkSession, root: str, names: list[str], folded: str | None, upto: str | None = None) -> tuple[Frames | None, int]:
    """All rows since the table began, with those up to ``folded`` folded, and the batches since."""
    paths = _committed_after(spark, f"{root}/changes", folded, upto)
    count = len(paths)
    if folded is not None:
        paths.append(_committed_path(spark, f"{root}/folded", folded))
    return {n: spark.read.parquet(*[f"{p}/{n}" for p in paths]) for n in names} if paths else None, count


def write_changes(frames: Frames, root: str, version: str, fold: Callable[[Frames], Frames], every: int = FOLD_AFTER) -> None:
    """Add a batch's rows to the change log at ``root``; ``fold`` merges all rows of a key into one.

    Writing a version again replaces it, so a batch repeated after a stop counts once."""
    spark = next(iter(frames.values())).sparkSession
    write_state(frames, f"{root}/changes", version)
    rows, batches = _changes(spark, root, list(frames), latest_version(spark, f"{root}/folded", before=version), version)
    if batches >= every:
        write_state(fold(rows), f"{root}/folded", version)


def read_changes(spark: SparkSession, root: str, names: list[str], fold: Callable[[Frames], Frames]) -> Frames | None:
    """The tables of a change log with one row per key, or None before the first batch."""
    rows, _ = _changes(spark, root, names, latest_version(spark, f"{root}/folded"))
    return None if rows is None else fold(rows)
