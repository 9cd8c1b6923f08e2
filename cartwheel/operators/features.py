"""Clustering features: standardisation and the outlier filters.

Statistics are per store and tiny (one row per store), so they are broadcast
back to the users. Quartiles for the Tukey fences are exact by default, using
the distributed ranking of ``exact_quantiles``; ``approx=True`` switches to
``percentile_approx`` (a bounded-memory sketch, rank error ≤ n / accuracy)
for very large customer tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.scalars import is_churned
from cartwheel.operators.numbering import exact_quantiles
from cartwheel.schemas import FEATURES, Z_LIMIT

APPROX_ACCURACY = 10000


def feature_stats(users: DataFrame, cols: list[str] = FEATURES) -> DataFrame:
    """Per store: mean ``mu_<c>`` and population deviation ``sd_<c>`` of each column."""
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [F.avg(x).alias(f"mu_{c}"), F.stddev_pop(x).alias(f"sd_{c}")]
    return users.groupBy("store").agg(*aggs)


def z_expr(c: str) -> Column:
    """(x − μ) / σ, 0 when σ is 0, null when x is null."""
    x = F.col(c).cast("double")
    sd = F.col(f"sd_{c}")
    return F.when(x.isNull(), F.lit(None).cast("double")).when(sd == 0, F.lit(0.0)).otherwise(
        (x - F.col(f"mu_{c}")) / sd
    )


def standardize(
    users: DataFrame, stats: DataFrame | None = None, cols: list[str] = FEATURES, keep: list[str] | None = None
) -> DataFrame:
    """Add ``z_<c>`` for each column, using ``stats`` (default: over ``users``).

    ``keep`` lists the input columns to carry along (default: all).
    """
    stats = stats if stats is not None else feature_stats(users, cols)
    keep = keep if keep is not None else users.columns
    joined = users.join(F.broadcast(stats), "store")
    return joined.select(*keep, *[z_expr(c).alias(f"z_{c}") for c in cols])


def inlier_expr(cols: list[str] = FEATURES, limit: float = Z_LIMIT) -> Column:
    """True when every z is non-null and strictly within ``limit``."""
    zs = F.array(*[F.col(f"z_{c}") for c in cols])
    return F.coalesce(F.forall(zs, lambda z: F.abs(z) < F.lit(limit)), F.lit(False))


def zscore_inliers(users: DataFrame) -> DataFrame:
    """(store, user_id, is_inlier) for every user."""
    z = standardize(users, keep=["store", "user_id"])
    return z.select("store", "user_id", inlier_expr().alias("is_inlier"))


def eligible_expr() -> Column:
    """Active (not churned) and an inlier: the population that k-means sees."""
    return ~is_churned("days_since_last_purchase") & inlier_expr()


def clustering_population(users: DataFrame) -> DataFrame:
    """Users eligible for segmentation (z over all users, churned included)."""
    z = standardize(users, keep=["store", "user_id", "days_since_last_purchase"])
    return z.filter(eligible_expr()).select("store", "user_id")


def long_values(df: DataFrame, cols: list[str], key_cols: list[str], name: str = "feature") -> DataFrame:
    """Unpivot ``cols`` (as doubles) into (key..., name, value)."""
    wide = df.select(*key_cols, *[F.col(c).cast("double").alias(c) for c in cols])
    return wide.unpivot(key_cols, cols, name, "value")


def quartiles(
    long: DataFrame,
    group_cols: list[str],
    approx: bool = False,
    probs: dict[str, float] | None = None,
) -> DataFrame:
    """Quartiles per group of a long (…, value) table, exact or approximate."""
    probs = probs or {"q25": 0.25, "q50": 0.5, "q75": 0.75}
    if not approx:
        return exact_quantiles(long, group_cols, "value", probs)
    pct = F.percentile_approx("value", list(probs.values()), APPROX_ACCURACY)
    return long.groupBy(*group_cols).agg(pct.alias("_qs")).select(
        *group_cols, *[F.col("_qs")[i].alias(q) for i, q in enumerate(probs)]
    )


def tukey_fences(users: DataFrame, cols: list[str] = FEATURES, approx: bool = False, k: float = 1.5) -> DataFrame:
    """Per (store, feature): lower and upper Tukey fences from the quartiles."""
    long = long_values(users, cols, ["store", "user_id"])
    q = quartiles(long, ["store", "feature"], approx, {"q25": 0.25, "q75": 0.75})
    iqr = F.col("q75") - F.col("q25")
    return q.select(
        "store",
        "feature",
        (F.col("q25") - F.lit(k) * iqr).alias("lo"),
        (F.col("q75") + F.lit(k) * iqr).alias("hi"),
    )


def iqr_filter(users: DataFrame, cols: list[str] = FEATURES, approx: bool = False, k: float = 1.5) -> DataFrame:
    """Users with no non-null feature strictly outside its store's fences.

    The fences table has (stores × features) rows; it is pivoted to one row
    per store and broadcast.
    """
    fences = tukey_fences(users, cols, approx, k)
    wide = fences.groupBy("store").pivot("feature", cols).agg(F.first(F.struct("lo", "hi")))
    wide = wide.select("store", *[F.col(c).alias(f"fence_{c}") for c in cols])
    joined = users.join(F.broadcast(wide), "store")
    outside = [
        F.coalesce(
            (F.col(c).cast("double") < F.col(f"fence_{c}.lo"))
            | (F.col(c).cast("double") > F.col(f"fence_{c}.hi")),
            F.lit(False),
        )
        for c in cols
    ]
    dropped = reduce(lambda a, b: a | b, outside)
    return joined.filter(~dropped).select(*users.columns)
