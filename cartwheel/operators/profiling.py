"""Profiles of the customer table: the numbers behind summary charts.

Each profile works on the eleven profiled columns (``EDA``), with the weekday
name turned into 1..7. The data is unpivoted to (store, user_id, column_name,
value) once; every statistic is then an aggregation keyed by
(store, column_name). Per-column statistics (a few rows per store) are
broadcast back where a second pass needs them. Quartiles are exact by
default (distributed ranking) or approximate with ``approx=True``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.scalars import weekday_number
from cartwheel.operators.features import feature_stats, long_values, quartiles
from cartwheel.schemas import EDA, FEATURES

KEY = ["store", "column_name"]
DENSITY_POINTS = 200


def profiled_columns(users: DataFrame) -> DataFrame:
    """store, user_id and the eleven profiled columns (weekday as 1..7)."""
    cols = [
        weekday_number("day_of_week").cast("int").alias(c) if c == "day_of_week" else F.col(c)
        for c in EDA
    ]
    return users.select("store", "user_id", *cols)


def profiled_long(users: DataFrame) -> DataFrame:
    return long_values(profiled_columns(users), EDA, ["store", "user_id"], "column_name")


def column_info(users: DataFrame) -> DataFrame:
    """Per (store, column): type name, row count and non-null count."""
    wide = profiled_columns(users)
    types = {f.name: f.dataType.simpleString() for f in wide.schema.fields}
    counts = wide.groupBy("store").agg(
        F.count(F.lit(1)).alias("row_count"), *[F.count(c).alias(c) for c in EDA]
    )
    long = counts.unpivot(["store", "row_count"], EDA, "column_name", "non_null_count")
    type_of = F.create_map(*[x for c in EDA for x in (F.lit(c), F.lit(types[c]))])
    return long.select(
        "store",
        "column_name",
        type_of[F.col("column_name")].alias("data_type"),
        "row_count",
        "non_null_count",
    )


def describe(users: DataFrame, approx: bool = False) -> DataFrame:
    """count, mean, sample std, min, quartiles and max per (store, column)."""
    long = profiled_long(users)
    basic = long.groupBy(*KEY).agg(
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    q = quartiles(long, KEY, approx)
    return basic.join(q, KEY, "left").select(
        *KEY, "count", "mean", "std", "min", "q25", "q50", "q75", "max"
    )


def _bin_stats(long: DataFrame) -> DataFrame:
    """Per (store, column): n, min, max, range and the automatic bin count."""
    basic = long.filter(F.col("value").isNotNull()).groupBy(*KEY).agg(
        F.count("value").alias("n"), F.min("value").alias("lo"), F.max("value").alias("hi")
    )
    q = quartiles(long, KEY, False, {"q25": 0.25, "q75": 0.75})
    s = basic.join(q, KEY)
    r = F.col("hi") - F.col("lo")
    iqr = F.col("q75") - F.col("q25")
    sturges = r / (F.log2(F.col("n")) + F.lit(1.0))
    fd = F.lit(2.0) * iqr * F.pow(F.col("n").cast("double"), F.lit(-1.0 / 3.0))
    width = F.when(iqr == 0, sturges).otherwise(F.least(sturges, fd))
    bins = F.when(r == 0, F.lit(1)).otherwise(F.greatest(F.ceil(r / width), F.lit(1))).cast("int")
    return s.select(*KEY, "n", "lo", "hi", r.alias("r"), bins.alias("bins"))


def _bin_of(value, lo, r, bins):
    """1-based equal-width bin of ``value``; the maximum falls in the last bin."""
    return F.when(r == 0, F.lit(1)).otherwise(
        F.least(F.floor((value - lo) * bins / r) + F.lit(1), bins)
    ).cast("int")


def histograms(users: DataFrame) -> DataFrame:
    """Equal-width histogram per (store, column), empty bins included."""
    long = profiled_long(users).filter(F.col("value").isNotNull())
    stats = _bin_stats(long)
    binned = long.join(F.broadcast(stats.select(*KEY, "lo", "r", "bins")), KEY)
    counts = binned.groupBy(*KEY, _bin_of(F.col("value"), F.col("lo"), F.col("r"), F.col("bins")).alias("bin")).agg(
        F.count(F.lit(1)).alias("count")
    )
    all_bins = stats.select(*KEY, "lo", "r", "bins", F.explode(F.sequence(F.lit(1), F.col("bins"))).alias("bin"))
    step = F.col("r") / F.col("bins")
    return all_bins.join(counts, [*KEY, "bin"], "left").select(
        *KEY,
        "bin",
        (F.col("lo") + (F.col("bin") - 1) * step).alias("lo"),
        (F.col("lo") + F.col("bin") * step).alias("hi"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
    )


def density_curves(users: DataFrame, points: int = DENSITY_POINTS) -> DataFrame:
    """Gaussian kernel density on an even grid, also scaled to histogram counts.

    Values are first reduced to (value, multiplicity). Each task adds the kernels
    of its values to one vector of ``points`` sums per store and column, so what
    is shuffled doesn't grow with the number of values.
    """
    long = profiled_long(users).filter(F.col("value").isNotNull())
    stats = _bin_stats(long).join(
        long.groupBy(*KEY).agg(F.stddev_samp("value").alias("s")), KEY
    )
    stats = stats.filter((F.col("n") >= 2) & (F.col("s") > 0)).select(
        *KEY,
        "n",
        "lo",
        "r",
        "bins",
        (F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2))).alias("h"),
    )
    distinct = long.groupBy(*KEY, "value").agg(F.count(F.lit(1)).alias("m"))
    joined = distinct.join(F.broadcast(stats), KEY).select(*KEY, "lo", "r", "h", "value", "m")

    def add_kernels(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[tuple, np.ndarray] = {}
        for frame in frames:
            for key, rows in frame.groupby([*KEY, "lo", "r", "h"]):
                *name, low, width, h = key
                grid = low + np.arange(points) * width / (points - 1)
                u = (grid - rows["value"].to_numpy()[:, None]) / h
                totals.setdefault(tuple(name), np.zeros(points))
                totals[tuple(name)] += rows["m"].to_numpy() @ np.exp(-u * u / 2)
        for name, sums in totals.items():
            yield pd.DataFrame({**dict(zip(KEY, name)), "point": np.arange(points), "k": sums})

    sums = joined.mapInPandas(add_kernels, ", ".join(f"{c} string" for c in KEY) + ", point long, k double")
    sums = sums.groupBy(*KEY, "point").agg(F.sum("k").alias("k"))
    out = sums.join(F.broadcast(stats), KEY)
    x_out = F.col("lo") + F.col("point") * F.col("r") / F.lit(points - 1)
    dens = F.col("k") / (F.col("n") * F.col("h") * F.lit(math.sqrt(2 * math.pi)))
    return out.select(
        *KEY,
        F.col("point").cast("int").alias("point"),
        x_out.alias("x"),
        dens.alias("density"),
        (dens * F.col("n") * (F.col("r") / F.col("bins"))).alias("scaled"),
    )


def _tukey_fences(long: DataFrame, k: float) -> DataFrame:
    """Quartiles and fences: one row per (store, column)."""
    q = quartiles(long, KEY)
    iqr = F.col("q75") - F.col("q25")
    return q.select(
        *KEY,
        "q25",
        "q50",
        "q75",
        (F.col("q25") - F.lit(k) * iqr).alias("lo_f"),
        (F.col("q75") + F.lit(k) * iqr).alias("hi_f"),
    )


def outlying_customers(users: DataFrame, k: float = 1.5) -> DataFrame:
    """The customers beyond the Tukey fences of each column, with their value."""
    long = profiled_long(users)
    v = F.col("value")
    beyond = (v < F.col("lo_f")) | (v > F.col("hi_f"))
    return long.join(F.broadcast(_tukey_fences(long, k)), KEY).filter(beyond).select(*KEY, "user_id", "value")


def box_stats(users: DataFrame, k: float = 1.5) -> DataFrame:
    """Quartiles, whiskers and the count of points beyond the Tukey fences.

    A column without any value has a row of nulls and no outliers."""
    long = profiled_long(users)
    v = F.col("value")
    return long.join(F.broadcast(_tukey_fences(long, k)), KEY, "left").groupBy(*KEY).agg(
        *[F.any_value(c).alias(c) for c in ("q25", "q50", "q75")],
        F.min(F.when(v >= F.col("lo_f"), v)).alias("lower_whisker"),
        F.max(F.when(v <= F.col("hi_f"), v)).alias("upper_whisker"),
        F.count_if((v < F.col("lo_f")) | (v > F.col("hi_f"))).alias("n_outliers"),
    )


def correlation_matrix(users: DataFrame) -> DataFrame:
    """Pearson r for all ordered pairs of profiled columns, pairwise-complete.

    Values are centred on their store means (one small aggregate, broadcast),
    then one pass aggregates, per (store, null pattern of the eleven columns),
    the row count, the sums, the cross-products and each column's min and max
    (nulls as 0 in the sums; the pattern says which values were present). A
    pair's complete rows are exactly the patterns with both columns present,
    so its co-moments are sums over a handful of pattern rows. r is null when
    fewer than two rows are complete or a column is constant over them
    (detected exactly from min = max). The many generated expressions are
    written as SQL text, so building the plan costs a few calls into the JVM.
    """
    cols = EDA
    wide = profiled_columns(users).selectExpr("store", *[f"CAST({c} AS DOUBLE) AS {c}" for c in cols])
    means = wide.groupBy("store").agg(*[F.expr(f"avg({c}) AS m_{c}") for c in cols])
    mask = " + ".join(f"(CASE WHEN {c} IS NOT NULL THEN {1 << i} ELSE 0 END)" for i, c in enumerate(cols))
    centred = wide.join(F.broadcast(means), "store").selectExpr(
        "store", *[f"{c} - m_{c} AS c{i}" for i, c in enumerate(cols)], f"{mask} AS mask"
    )
    k = len(cols)
    pairs = [(i, j) for i in range(k) for j in range(i, k)]
    aggs = ["count(1) AS n"]
    aggs += [f"sum(coalesce(c{i}, 0D)) AS s{i}" for i in range(k)]
    aggs += [f"min(c{i}) AS lo{i}" for i in range(k)] + [f"max(c{i}) AS hi{i}" for i in range(k)]
    aggs += [f"sum(coalesce(c{i}, 0D) * coalesce(c{j}, 0D)) AS p{i}_{j}" for i, j in pairs]
    # One row per (store, null pattern): at most 2^11 per store, usually a few.
    patterns = centred.groupBy("store", "mask").agg(*[F.expr(a) for a in aggs])
    structs = ", ".join(
        f"named_struct('a', {i}, 'b', {j}, 'both', (mask & {(1 << i) | (1 << j)}) = {(1 << i) | (1 << j)}, "
        f"'sa', s{i}, 'sb', s{j}, 'saa', p{i}_{i}, 'sbb', p{j}_{j}, 'sab', p{i}_{j}, "
        f"'lo_a', lo{i}, 'hi_a', hi{i}, 'lo_b', lo{j}, 'hi_b', hi{j})"
        for i, j in pairs
    )
    cells = patterns.selectExpr("store", "n", f"explode(array({structs})) AS c").filter("c.both")
    tot = cells.groupBy("store", "c.a", "c.b").agg(
        F.expr("sum(n) AS n"),
        *[F.expr(f"sum(c.{v}) AS {v}") for v in ("sa", "sb", "saa", "sbb", "sab")],
        F.expr("min(c.lo_a) AS lo_a"),
        F.expr("max(c.hi_a) AS hi_a"),
        F.expr("min(c.lo_b) AS lo_b"),
        F.expr("max(c.hi_b) AS hi_b"),
    )
    defined = "n >= 2 AND lo_a < hi_a AND lo_b < hi_b"
    r = (
        f"CASE WHEN NOT ({defined}) THEN NULL WHEN a = b THEN 1.0D ELSE "
        "least(1.0D, greatest(-1.0D, (n * sab - sa * sb) / "
        "sqrt((n * saa - sa * sa) * (n * sbb - sb * sb)))) END"
    )
    full = tot.selectExpr("store", "a", "b", f"{r} AS r")
    mirrored = full.filter("a <> b").selectExpr("store", "b AS a", "a AS b", "r")
    names = "array(" + ", ".join(f"'{c}'" for c in cols) + ")"
    grid = means.selectExpr("store", f"explode(sequence(0, {k - 1})) AS a").selectExpr(
        "store", "a", f"explode(sequence(0, {k - 1})) AS b"
    )
    return grid.join(full.unionByName(mirrored), ["store", "a", "b"], "left").selectExpr(
        "store",
        f"element_at({names}, a + 1) AS column_a",
        f"element_at({names}, b + 1) AS column_b",
        "r AS correlation",
    )


def _z_of(x):
    """Standardise ``x`` with the ``mu`` and ``sd`` columns (0 when sd is 0)."""
    return F.when(F.col("sd") == 0, F.lit(0.0)).otherwise((x - F.col("mu")) / F.col("sd"))


def feature_histograms(users: DataFrame, centres: DataFrame, bins: int = 20) -> DataFrame:
    """20-bin histogram of each standardised feature, marking centre bins.

    ``centres`` has (store, cluster, feature, z_centre). Since z is an
    increasing affine function of the feature, equal-width bins over
    [min z, max z] hold exactly the users whose original value falls in the
    matching bin over [min x, max x]; values are binned in original units,
    which keeps values on a bin edge on the same side whatever rounding the
    standardisation had. Bin edges are reported in z units.
    """
    stats = feature_stats(users).select(
        "store",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("feature"), F.col(f"mu_{c}").alias("mu"), F.col(f"sd_{c}").alias("sd"))
                    for c in FEATURES
                ]
            )
        ).alias("s"),
    ).select("store", "s.*")
    long = long_values(users, FEATURES, ["store", "user_id"]).filter(F.col("value").isNotNull())
    key = ["store", "feature"]
    ranges = long.groupBy(*key).agg(F.min("value").alias("xlo"), F.max("value").alias("xhi"))
    edges = ranges.join(F.broadcast(stats), key).select(
        *key,
        (F.col("xhi") - F.col("xlo")).alias("xr"),
        "xlo",
        _z_of(F.col("xlo")).alias("lo"),
        _z_of(F.col("xhi")).alias("hi"),
    ).withColumn("r", F.col("hi") - F.col("lo"))
    nb = F.lit(bins)
    counts = (
        long.join(F.broadcast(edges), key)
        .groupBy(*key, _bin_of(F.col("value"), F.col("xlo"), F.col("xr"), nb).alias("bin"))
        .agg(F.count(F.lit(1)).alias("count"))
    )
    c = F.col("z_centre")
    centre_bin = (
        F.when(c <= F.col("lo"), F.lit(1))
        .when(c >= F.col("hi"), nb)
        .otherwise(_bin_of(c, F.col("lo"), F.col("r"), nb))
    )
    marks = (
        centres.filter(F.col("z_centre").isNotNull())
        .join(F.broadcast(edges), key)
        .groupBy(*key, centre_bin.cast("int").alias("bin"))
        .agg(F.array_sort(F.collect_set(F.col("cluster").cast("int"))).alias("clusters"))
    )
    all_bins = edges.select(*key, "lo", "r", F.explode(F.sequence(F.lit(1), nb)).alias("bin"))
    step = F.col("r") / nb
    return (
        all_bins.join(counts, [*key, "bin"], "left")
        .join(marks, [*key, "bin"], "left")
        .select(
            *key,
            "bin",
            (F.col("lo") + (F.col("bin") - 1) * step).alias("lo"),
            (F.col("lo") + F.col("bin") * step).alias("hi"),
            F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
            F.coalesce(F.col("clusters"), F.array().cast("array<int>")).alias("clusters"),
        )
    )
