"""Dense sequence numbers and exact quantiles without a single-partition window.

``row_number()`` over a window partitioned only by store moves a whole shop
into one task. ``number_rows`` instead range-partitions the rows on
(group, order) across many tasks, sorts each partition, takes each row's
position inside its partition, and adds the number of rows of the same group
in all earlier partitions. The per-partition counts form a table of at most
(partitions + groups) rows, so broadcasting it is safe at any data size.

The positions are read twice (for the counts and for the numbering), and a
re-run of the range exchange after an upstream shuffle may sample other
bounds, so the tagged rows are materialised once with a reliable
``checkpoint()`` in the cluster's shared checkpoint folder. The result then
depends only on the data and the order key, which must order the rows of a
group uniquely.

``exact_quantiles`` needs no numbering at all: an approximate quantile sketch
brackets each wanted rank, one pass counts the values below the bracket, and
only the few values inside it are sorted to pick the exact ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.session import checkpoint_root, context_checkpoint_dir

# monotonically_increasing_id() keeps the partition index above bit 33.
_PART_SHIFT = 33
_LOCAL_MASK = (1 << _PART_SHIFT) - 1
# Rank error of the bracketing sketch is at most n / SKETCH_ACCURACY.
SKETCH_ACCURACY = 10000


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def use_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``SparkContext`` at the configured shared checkpoint folder.

    With Spark Connect the server side reads ``spark.checkpoint.dir`` itself."""
    if context_checkpoint_dir(spark):
        return
    try:
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))
    except (AttributeError, NotImplementedError):
        return


def number_rows(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list,
    out: str,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``out`` = 1, 2, 3 ... within each group, following ``order_cols``.

    ``order_cols`` may be column names or sort expressions (e.g. ``F.desc``);
    together with ``group_cols`` they must order rows uniquely.
    """
    use_checkpoint_dir(df.sparkSession)
    n = _partitions(df, partitions)
    keys = [F.col(c) for c in group_cols] + [F.col(c) if isinstance(c, str) else c for c in order_cols]
    tagged = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_nr_rid", F.monotonically_increasing_id())
        .withColumn("_nr_part", F.shiftright("_nr_rid", _PART_SHIFT))
        .withColumn("_nr_idx", F.col("_nr_rid").bitwiseAND(F.lit(_LOCAL_MASK)))
        .checkpoint(eager=True)
    )
    counts = tagged.groupBy("_nr_part", *group_cols).agg(
        F.count(F.lit(1)).alias("_nr_n"), F.min("_nr_idx").alias("_nr_first")
    )
    before = Window.partitionBy(*group_cols).orderBy("_nr_part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = counts.select(
        "_nr_part",
        *group_cols,
        "_nr_first",
        F.coalesce(F.sum("_nr_n").over(before), F.lit(0)).alias("_nr_offset"),
    )
    numbered = tagged.join(F.broadcast(offsets), ["_nr_part", *group_cols])
    return numbered.withColumn(
        out, (F.col("_nr_offset") + F.col("_nr_idx") - F.col("_nr_first") + 1).cast("bigint")
    ).drop("_nr_rid", "_nr_part", "_nr_idx", "_nr_first", "_nr_offset")


def exact_quantiles(
    values: DataFrame,
    group_cols: list[str],
    value_col: str,
    probs: dict[str, float],
    accuracy: int = SKETCH_ACCURACY,
) -> DataFrame:
    """Linearly interpolated quantiles, exact, with bounded memory per group.

    For a group of n non-null values, quantile p lies at 0-based rank
    pos = (n − 1)·p of the sorted values, interpolated between the values at
    floor(pos) and ceil(pos). A sketch with rank error ≤ n / accuracy gives
    values ``lo`` and ``hi`` whose ranks bracket both (for n < 4·accuracy the
    bracket is simply [min, max]). One aggregate counts the values under ``lo``
    as a single row, and each different value in [lo, hi]; these rows alone
    (from about 4·n / accuracy values per quantile) are shuffled and ranked by
    a window, and the wanted ranks are read off. Returns one row per group
    with one column per key of ``probs``.
    """
    vals = values.filter(F.col(value_col).isNotNull()).select(
        *group_cols, F.col(value_col).cast("double").alias("_v")
    )
    d = 2.0 / accuracy
    small = F.col("_n") < F.lit(4 * accuracy)
    sketches = [
        F.percentile_approx("_v", [max(0.0, p - d), min(1.0, p + d)], accuracy).alias(f"_b_{q}")
        for q, p in probs.items()
    ]
    bounds = vals.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_v").alias("_min"), F.max("_v").alias("_max"), *sketches
    )
    brackets = [
        F.struct(
            F.lit(q).alias("_q"),
            F.lit(float(p)).alias("_p"),
            F.when(small, F.col("_min")).otherwise(F.col(f"_b_{q}")[0]).alias("_lo"),
            F.when(small, F.col("_max")).otherwise(F.col(f"_b_{q}")[1]).alias("_hi"),
        )
        for q, p in probs.items()
    ]
    targets = bounds.select(*group_cols, "_n", F.explode(F.array(*brackets)).alias("_t")).select(
        *group_cols, "_n", "_t.*"
    )
    targets = targets.withColumn("_pos", (F.col("_n") - 1) * F.col("_p"))
    # (groups × quantiles) rows: bounded by the number of groups.
    tagged = vals.join(F.broadcast(targets), group_cols).filter(F.col("_v") <= F.col("_hi"))
    inside = F.when(F.col("_v") >= F.col("_lo"), F.col("_v"))
    counts = tagged.groupBy(*group_cols, "_q", "_pos", inside.alias("_v")).agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(*group_cols, "_q").orderBy(F.asc_nulls_first("_v"))
    ranked = counts.withColumn("_upto", F.sum("_c").over(w))
    # A value holds the 0-based ranks from ``_upto - _c`` up to, not including, ``_upto``.
    end = F.col("_upto")

    def value_at(rank):
        return F.max(F.when((rank >= end - F.col("_c")) & (rank < end), F.col("_v")))

    picked = ranked.groupBy(*group_cols, "_q", "_pos").agg(
        value_at(F.floor("_pos")).alias("_vlo"), value_at(F.ceil("_pos")).alias("_vhi")
    )
    frac = F.col("_pos") - F.floor("_pos")
    value = F.col("_vlo") + (F.col("_vhi") - F.col("_vlo")) * frac
    # A bracket that missed a rank would leave it without a value: fail loudly.
    checked = picked.select(
        *group_cols,
        "_q",
        F.when(F.col("_vlo").isNotNull() & F.col("_vhi").isNotNull(), value)
        .otherwise(F.raise_error(F.lit("quantile bracket missed its rank")).cast("double"))
        .alias("_val"),
    )
    return checked.groupBy(*group_cols).pivot("_q", list(probs)).agg(F.first("_val"))
