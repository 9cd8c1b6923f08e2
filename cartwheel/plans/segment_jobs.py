"""Jobs for clustering features, customer profiles and segments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.operators import features, profiling, segments
from cartwheel.operators.segments import ZCOLS
from cartwheel.plans.customer_jobs import USER_TABLE_SQL, materialized_users
from cartwheel.schemas import EDA, FEATURES, PROFILE
from cartwheel.session import run_folder
from cartwheel.sources import tables
from cartwheel.sources.sinks import read_by_store, write_by_store


def _users(spark: SparkSession, folder: str) -> DataFrame:
    """The customer table, written once for this run: every job here reads it
    in several branches (statistics, quantiles, joins back), which would each
    re-derive it from the order lines."""
    return materialized_users(spark, folder, run_folder(spark, "users"))


# ---------------------------------------------------------------- features


def standardize_features(spark: SparkSession, folder: str) -> DataFrame:
    return features.standardize(_users(spark, folder), keep=["store", "user_id"])


def zscore_inliers(spark: SparkSession, folder: str) -> DataFrame:
    return features.zscore_inliers(_users(spark, folder))


def clustering_population(spark: SparkSession, folder: str) -> DataFrame:
    return features.clustering_population(_users(spark, folder))


def iqr_filter(spark: SparkSession, folder: str) -> DataFrame:
    return features.iqr_filter(_users(spark, folder)).select("store", "user_id")


def iqr_filter_approx(spark: SparkSession, folder: str) -> DataFrame:
    return features.iqr_filter(_users(spark, folder), approx=True).select("store", "user_id")


# ---------------------------------------------------------------- profiles


def column_info(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.column_info(_users(spark, folder))


def describe_users(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.describe(_users(spark, folder))


def describe_users_approx(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.describe(_users(spark, folder), approx=True)


def histograms(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.histograms(_users(spark, folder))


def density_curves(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.density_curves(_users(spark, folder))


def box_stats(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.box_stats(_users(spark, folder))


def outlying_customers(spark: SparkSession, folder: str) -> DataFrame:
    """The customers behind the outlier counts of ``box_stats``."""
    return profiling.outlying_customers(_users(spark, folder))


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.correlation_matrix(_users(spark, folder))


# ---------------------------------------------------------------- segments


def segment_users(spark: SparkSession, folder: str) -> DataFrame:
    """Refit k-means; write the segmented table, scaler statistics and centres."""
    out = run_folder(spark, "segmentation")
    users = materialized_users(spark, folder, out)
    seg, stats, centres = segments.segment_users(users)
    write_by_store(seg, f"{out}/segmented")
    write_by_store(stats, f"{out}/scaler")
    write_by_store(segments.centres_frame(spark, centres, stats), f"{out}/centres")
    written = read_by_store(spark, f"{out}/segmented", seg.schema)
    return written.select("store", "user_id", "is_churned", "cluster")


def elbow_curve(spark: SparkSession, folder: str) -> DataFrame:
    """WCSS for k = 1..10 per store, on Tukey-filtered standardised users."""
    return segments.elbow_curve(_users(spark, folder))


def calinski_harabasz_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Score of a fresh k = 4 fit over all users with complete features."""
    users = _users(spark, folder)
    complete = users.filter(
        F.coalesce(*[F.when(F.col(c).isNull(), F.lit(False)) for c in FEATURES], F.lit(True))
    )
    z = features.standardize(complete, keep=["store", "user_id"])
    labelled, _ = segments.kmeans(z)
    return segments.calinski_harabasz(labelled)


def _saved(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return _users(spark, folder), tables.segment_assignments(spark, folder)


def calinski_harabasz_saved(spark: SparkSession, folder: str) -> DataFrame:
    users, saved = _saved(spark, folder)
    return segments.for_every_store(segments.calinski_harabasz(segments.saved_scoring_rows(users, saved)), users)


def davies_bouldin_saved(spark: SparkSession, folder: str) -> DataFrame:
    users, saved = _saved(spark, folder)
    return segments.for_every_store(segments.davies_bouldin(segments.saved_scoring_rows(users, saved)), users)


def segment_centroids(spark: SparkSession, folder: str) -> DataFrame:
    return segments.segment_centroids(*_saved(spark, folder))


def segment_means(spark: SparkSession, folder: str) -> DataFrame:
    return segments.segment_means(*_saved(spark, folder))


def segment_profile(spark: SparkSession, folder: str) -> DataFrame:
    return segments.segment_profile(*_saved(spark, folder))


def top_products_per_segment(spark: SparkSession, folder: str) -> DataFrame:
    return segments.top_products_per_segment(*_saved(spark, folder))


def assign_new_users(spark: SparkSession, folder: str) -> DataFrame:
    return segments.assign_new_users(*_saved(spark, folder))


def segment_drift(spark: SparkSession, folder: str) -> DataFrame:
    return segments.segment_drift(tables.ledger(spark, folder), tables.segment_assignments(spark, folder))


def feature_histograms_with_centroids(spark: SparkSession, folder: str) -> DataFrame:
    users, saved = _saved(spark, folder)
    return profiling.feature_histograms(users, segments.segment_centroids(users, saved))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_U = f"u AS ({USER_TABLE_SQL})"
_SA = "sa AS (SELECT DISTINCT * FROM segment_assignments)"


def _stats_sql(src: str, cols: list[str]) -> str:
    parts = ", ".join(f"avg({c}::DOUBLE) AS mu_{c}, stddev_pop({c}::DOUBLE) AS sd_{c}" for c in cols)
    return f"SELECT store, {parts} FROM {src} GROUP BY store"


def _z_sql(c: str) -> str:
    return f"CASE WHEN {c} IS NULL THEN NULL WHEN sd_{c} = 0 THEN 0.0 ELSE ({c} - mu_{c}) / sd_{c} END"


_ZSEL = ", ".join(f"{_z_sql(c)} AS z_{c}" for c in FEATURES)
_INLIER = " AND ".join(f"coalesce(abs(z_{c}) < 3, false)" for c in FEATURES)

STANDARDIZE_FEATURES_SQL = f"""
WITH {_U}, s AS ({_stats_sql('u', FEATURES)})
SELECT store, user_id, {_ZSEL} FROM u JOIN s USING (store)
"""

ZSCORE_INLIERS_SQL = f"""
SELECT store, user_id, ({_INLIER}) AS is_inlier FROM ({STANDARDIZE_FEATURES_SQL})
"""

CLUSTERING_POPULATION_SQL = f"""
WITH {_U}, s AS ({_stats_sql('u', FEATURES)}),
z AS (SELECT store, user_id, days_since_last_purchase, {_ZSEL} FROM u JOIN s USING (store))
SELECT store, user_id FROM z WHERE days_since_last_purchase <= 90 AND {_INLIER}
"""

_Q = ", ".join(
    f"quantile_cont({c}, 0.25) AS q25_{c}, quantile_cont({c}, 0.75) AS q75_{c}" for c in FEATURES
)
_OUT = " OR ".join(
    f"coalesce({c} < q25_{c} - 1.5 * (q75_{c} - q25_{c}) OR {c} > q75_{c} + 1.5 * (q75_{c} - q25_{c}), false)"
    for c in FEATURES
)
IQR_FILTER_SQL = f"""
WITH {_U}, q AS (SELECT store, {_Q} FROM u GROUP BY store)
SELECT store, user_id FROM u JOIN q USING (store) WHERE NOT ({_OUT})
"""

_WEEKDAY_NUM = (
    "CASE day_of_week WHEN 'Monday' THEN 1 WHEN 'Tuesday' THEN 2 WHEN 'Wednesday' THEN 3 "
    "WHEN 'Thursday' THEN 4 WHEN 'Friday' THEN 5 WHEN 'Saturday' THEN 6 WHEN 'Sunday' THEN 7 END"
)
_PCOLS = ", ".join(
    (f"({_WEEKDAY_NUM})::DOUBLE AS day_of_week" if c == "day_of_week" else f"{c}::DOUBLE AS {c}") for c in EDA
)
_LONG = f"""{_U}, p AS (SELECT store, user_id, {_PCOLS} FROM u),
long AS (UNPIVOT p ON {', '.join(EDA)} INTO NAME column_name VALUE value)"""

_TYPES = {
    "days_since_last_purchase": "bigint",
    "day_of_week": "int",
    "hour": "int",
    "orders_count": "bigint",
    "total_spent": "decimal(28,2)",
    "average_purchase_value": "double",
    "purchase_freq": "double",
    "prefered_product": "bigint",
    "total_items_purchased": "bigint",
    "order_size": "double",
    "lt": "bigint",
}
_TYPE_CASE = "CASE column_name " + " ".join(f"WHEN '{c}' THEN '{t}'" for c, t in _TYPES.items()) + " END"

COLUMN_INFO_SQL = f"""
WITH {_U}, p AS (SELECT store, user_id, {_PCOLS} FROM u),
all_long AS (SELECT * FROM p UNPIVOT INCLUDE NULLS (value FOR column_name IN ({', '.join(EDA)})))
SELECT store, column_name, {_TYPE_CASE} AS data_type, count(*) AS row_count,
       count(value) AS non_null_count
FROM all_long GROUP BY store, column_name
"""

DESCRIBE_USERS_SQL = f"""
WITH {_LONG}
SELECT store, column_name, count(value) AS count, avg(value) AS mean, stddev_samp(value) AS std,
       min(value) AS min, quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50,
       quantile_cont(value, 0.75) AS q75, max(value) AS max
FROM long GROUP BY store, column_name
"""

_BINS = f"""{_LONG},
st AS (SELECT store, column_name, count(*) AS n, min(value) AS lo, max(value) AS hi,
              max(value) - min(value) AS r,
              quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.75) AS q75
       FROM long GROUP BY ALL),
b AS (SELECT *, CASE WHEN r = 0 THEN 1 ELSE greatest(ceil(r / CASE WHEN q75 - q25 = 0
                  THEN r / (log2(n) + 1.0)
                  ELSE least(r / (log2(n) + 1.0), 2.0 * (q75 - q25) * pow(n::DOUBLE, -1.0 / 3.0)) END), 1)
                END::INTEGER AS bins FROM st)"""

HISTOGRAMS_SQL = f"""
WITH {_BINS},
c AS (SELECT store, column_name,
             CASE WHEN r = 0 THEN 1 ELSE least(floor((value - lo) * bins / r) + 1, bins) END::INTEGER AS bin,
             count(*) AS cnt
      FROM long JOIN b USING (store, column_name) GROUP BY ALL),
g AS (SELECT store, column_name, lo, r, bins, unnest(range(1, bins + 1))::INTEGER AS bin FROM b)
SELECT g.store, g.column_name, g.bin, g.lo + (g.bin - 1) * (g.r / g.bins) AS lo,
       g.lo + g.bin * (g.r / g.bins) AS hi, coalesce(c.cnt, 0) AS count
FROM g LEFT JOIN c USING (store, column_name, bin)
"""

DENSITY_CURVES_SQL = f"""
WITH {_BINS},
s AS (SELECT store, column_name, stddev_samp(value) AS sd FROM long GROUP BY ALL),
k AS (SELECT b.*, sd * pow(n::DOUBLE, -0.2) AS h FROM b JOIN s USING (store, column_name)
      WHERE n >= 2 AND sd > 0),
grid AS (SELECT range::INTEGER AS point FROM range(200))
SELECT store, column_name, point, any_value(lo) + point * any_value(r) / 199 AS x,
       sum(exp(-(((lo + point * r / 199) - value) / h) * (((lo + point * r / 199) - value) / h) / 2))
         / (any_value(n) * any_value(h) * sqrt(2 * pi())) AS density,
       sum(exp(-(((lo + point * r / 199) - value) / h) * (((lo + point * r / 199) - value) / h) / 2))
         / (any_value(n) * any_value(h) * sqrt(2 * pi())) * any_value(n) * (any_value(r) / any_value(bins))
         AS scaled
FROM long JOIN k USING (store, column_name) CROSS JOIN grid
GROUP BY store, column_name, point
"""

BOX_STATS_SQL = f"""
WITH {_LONG},
q AS (SELECT store, column_name, quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50,
             quantile_cont(value, 0.75) AS q75 FROM long GROUP BY ALL),
f AS (SELECT *, q25 - 1.5 * (q75 - q25) AS lo_f, q75 + 1.5 * (q75 - q25) AS hi_f FROM q)
SELECT store, column_name, any_value(q25) AS q25, any_value(q50) AS q50, any_value(q75) AS q75,
       min(value) FILTER (WHERE value >= lo_f) AS lower_whisker,
       max(value) FILTER (WHERE value <= hi_f) AS upper_whisker,
       count(*) FILTER (WHERE value < lo_f OR value > hi_f) AS n_outliers
FROM long JOIN f USING (store, column_name) GROUP BY store, column_name
"""

OUTLYING_CUSTOMERS_SQL = f"""
WITH {_LONG},
q AS (SELECT store, column_name, quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.75) AS q75 FROM long GROUP BY ALL)
SELECT store, column_name, user_id, value::DOUBLE AS value FROM long JOIN q USING (store, column_name)
WHERE value < q25 - 1.5 * (q75 - q25) OR value > q75 + 1.5 * (q75 - q25)
"""

CORRELATION_MATRIX_SQL = f"""
WITH {_U}, p AS (SELECT store, user_id, {_PCOLS} FROM u),
l AS (SELECT * FROM p UNPIVOT INCLUDE NULLS (value FOR column_name IN ({', '.join(EDA)})))
SELECT a.store, a.column_name AS column_a, b.column_name AS column_b,
       CASE WHEN var_pop(a.value) FILTER (WHERE b.value IS NOT NULL) > 0
             AND var_pop(b.value) FILTER (WHERE a.value IS NOT NULL) > 0
            THEN corr(b.value, a.value) END AS correlation
FROM l a JOIN l b USING (store, user_id) GROUP BY ALL
"""

_ZCENT = ", ".join(f"avg(z_{c}) AS {c}" for c in FEATURES)
SEGMENT_CENTROIDS_SQL = f"""
WITH {_U}, {_SA}, s AS ({_stats_sql('u', FEATURES)}),
z AS (SELECT store, user_id, {_ZSEL} FROM u JOIN s USING (store)),
m AS (SELECT store, cluster, {_ZCENT} FROM z JOIN sa USING (store, user_id)
      WHERE cluster <> -1 GROUP BY store, cluster),
l AS (SELECT * FROM m UNPIVOT INCLUDE NULLS (z_centre FOR feature IN ({', '.join(FEATURES)}))),
st AS (UNPIVOT (SELECT store, {', '.join(f'{{"mu": mu_{c}, "sd": sd_{c}}} AS {c}' for c in FEATURES)} FROM s)
       ON {', '.join(FEATURES)} INTO NAME feature VALUE ms)
SELECT l.store, l.cluster, l.feature, l.z_centre,
       CASE WHEN ms.sd = 0 THEN ms.mu ELSE l.z_centre * ms.sd + ms.mu END AS centre
FROM l JOIN st USING (store, feature)
"""

_MEANS = ", ".join(f"avg({c}::DOUBLE) AS mean_{c}" for c in PROFILE)
SEGMENT_MEANS_SQL = f"""
WITH {_U}, {_SA}
SELECT store, cluster, count(*) AS users, {_MEANS}
FROM u JOIN sa USING (store, user_id) GROUP BY store, cluster
"""

TOP_PRODUCTS_PER_SEGMENT_SQL = f"""
WITH {_U}, {_SA},
c AS (SELECT store, cluster, prefered_product, count(*) AS n FROM u JOIN sa USING (store, user_id)
      GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY store, cluster ORDER BY n DESC, prefered_product) AS rn
      FROM c)
SELECT store, cluster, list(prefered_product ORDER BY rn) AS products, list(n ORDER BY rn) AS counts
FROM r WHERE rn <= 5 GROUP BY store, cluster
"""

SEGMENT_PROFILE_SQL = f"""
WITH {_U}, {_SA}, t AS ({TOP_PRODUCTS_PER_SEGMENT_SQL}),
b AS (SELECT store, cluster, count(*) AS users,
             count(*) FILTER (WHERE days_since_last_purchase > 90) AS churned_users,
             avg(total_spent::DOUBLE) AS mean_total_spent, avg(order_size) AS mean_order_size
      FROM u JOIN sa USING (store, user_id) GROUP BY ALL)
SELECT b.store, b.cluster, b.users, b.churned_users, b.churned_users / b.users AS churn_share,
       b.mean_total_spent, b.mean_order_size, t.products AS top_products
FROM b LEFT JOIN t USING (store, cluster)
"""

_COMPLETE = " AND ".join(f"{c} IS NOT NULL" for c in FEATURES)
_SAVED_ROWS = f"""{_U}, {_SA},
r0 AS (SELECT u.*, sa.cluster FROM u JOIN sa USING (store, user_id)
       WHERE sa.cluster <> -1 AND {_COMPLETE}),
s AS ({_stats_sql('r0', FEATURES)}),
r AS (SELECT store, user_id, cluster, {_ZSEL} FROM r0 JOIN s USING (store))"""



def _ZSUM(term: str) -> str:
    """Sum of ``term`` over the six z columns (``{z}`` is the column name)."""
    return " + ".join(term.format(z=z) for z in ZCOLS)


CALINSKI_HARABASZ_SAVED_SQL = f"""
WITH {_SAVED_ROWS},
g AS (SELECT store, {', '.join(f'avg({z}) AS g_{z}' for z in ZCOLS)} FROM r GROUP BY store),
c AS (SELECT store, cluster, count(*) AS n, {', '.join(f'avg({z}) AS m_{z}, var_pop({z}) AS v_{z}' for z in ZCOLS)}
      FROM r GROUP BY ALL),
t AS (SELECT store, sum(n) AS n_users, count(*)::INTEGER AS n_clusters,
             sum(n * ({_ZSUM('(m_{z} - g_{z}) * (m_{z} - g_{z})')})) AS B,
             sum(n * ({_ZSUM('v_{z}')})) AS W
      FROM c JOIN g USING (store) GROUP BY store)
SELECT store, coalesce(n_users, 0) AS n_users, coalesce(n_clusters, 0) AS n_clusters,
       CASE WHEN n_clusters < 2 OR n_clusters >= n_users THEN NULL WHEN W = 0 THEN 1.0
            ELSE (B / (n_clusters - 1)) / (W / (n_users - n_clusters)) END AS score
FROM (SELECT DISTINCT store FROM u) LEFT JOIN t USING (store)
"""

DAVIES_BOULDIN_SAVED_SQL = f"""
WITH {_SAVED_ROWS},
c AS (SELECT store, cluster, count(*) AS n, {', '.join(f'avg({z}) AS c_{z}' for z in ZCOLS)}
      FROM r GROUP BY ALL),
sp AS (SELECT store, cluster, avg(sqrt({_ZSUM('(r.{z} - c.c_{z}) * (r.{z} - c.c_{z})')})) AS s
      FROM r JOIN c USING (store, cluster) GROUP BY ALL),
cs AS (SELECT * FROM c JOIN sp USING (store, cluster)),
pr AS (SELECT a.store, a.cluster AS i,
              max(CASE WHEN sqrt({_ZSUM('(a.c_{z} - b.c_{z}) * (a.c_{z} - b.c_{z})')}) = 0 THEN 0.0
                       ELSE (a.s + b.s) / sqrt({_ZSUM('(a.c_{z} - b.c_{z}) * (a.c_{z} - b.c_{z})')}) END) AS worst
       FROM cs a JOIN cs b ON a.store = b.store AND a.cluster <> b.cluster GROUP BY ALL),
t AS (SELECT store, sum(n) AS n_users, count(*)::INTEGER AS n_clusters FROM c GROUP BY store)
SELECT a.store, coalesce(t.n_users, 0) AS n_users, coalesce(t.n_clusters, 0) AS n_clusters,
       CASE WHEN t.n_clusters < 2 OR t.n_clusters >= t.n_users THEN NULL
            ELSE (SELECT avg(worst) FROM pr WHERE pr.store = a.store) END AS score
FROM (SELECT DISTINCT store FROM u) a LEFT JOIN t ON t.store = a.store
"""

_NEAREST_DIST = " + ".join(f"(n.z_{c} - ok.{c}) * (n.z_{c} - ok.{c})" for c in FEATURES)

ASSIGN_NEW_USERS_SQL = f"""
WITH {_U}, {_SA}, s AS ({_stats_sql('u', FEATURES)}),
z AS (SELECT store, user_id, days_since_last_purchase, {_ZSEL} FROM u JOIN s USING (store)),
cen AS (SELECT store, cluster, {_ZCENT} FROM z JOIN sa USING (store, user_id)
        WHERE cluster <> -1 GROUP BY store, cluster),
ok AS (SELECT * FROM cen WHERE {' AND '.join(f'{c} IS NOT NULL' for c in FEATURES)}),
n AS (SELECT * FROM z WHERE NOT EXISTS (
        SELECT 1 FROM sa WHERE sa.store = z.store AND sa.user_id = z.user_id)),
d AS (SELECT n.store, n.user_id, ok.cluster,
             {_NEAREST_DIST} AS dist
      FROM n JOIN ok USING (store)
      WHERE n.days_since_last_purchase <= 90 AND {_INLIER.replace('z_', 'n.z_')}),
best AS (SELECT store, user_id, arg_min(cluster, (dist, cluster)) AS cluster FROM d GROUP BY ALL)
SELECT n.store, n.user_id, coalesce(best.cluster, -1)::INTEGER AS cluster
FROM n LEFT JOIN best USING (store, user_id)
"""

SEGMENT_DRIFT_SQL = """
SELECT l.store, l.user_id, l.cluster AS ledger_cluster, a.cluster AS saved_cluster
FROM (SELECT DISTINCT * FROM ledger) l
JOIN (SELECT DISTINCT * FROM segment_assignments) a USING (store, user_id)
WHERE l.cluster <> a.cluster
"""

FEATURE_HISTOGRAMS_WITH_CENTROIDS_SQL = f"""
WITH {_U}, {_SA}, s AS ({_stats_sql('u', FEATURES)}),
z AS (SELECT store, user_id, {', '.join(f'{_z_sql(c)} AS {c}' for c in FEATURES)} FROM u JOIN s USING (store)),
x AS (SELECT store, user_id, {', '.join(f'{c}::DOUBLE AS {c}' for c in FEATURES)} FROM u),
l AS (UNPIVOT x ON {', '.join(FEATURES)} INTO NAME feature VALUE value),
zl AS (UNPIVOT z ON {', '.join(FEATURES)} INTO NAME feature VALUE value),
st AS (SELECT store, feature, min(value) AS xlo, max(value) - min(value) AS xr FROM l GROUP BY ALL),
zs AS (SELECT store, feature, min(value) AS lo, max(value) AS hi, max(value) - min(value) AS r
       FROM zl GROUP BY ALL),
c AS (SELECT store, feature,
             CASE WHEN xr = 0 THEN 1 ELSE least(floor((value - xlo) * 20 / xr) + 1, 20) END::INTEGER AS bin,
             count(*) AS cnt
      FROM l JOIN st USING (store, feature) GROUP BY ALL),
m AS (SELECT store, cluster, {', '.join(f'avg({c}) AS {c}' for c in FEATURES)}
      FROM z JOIN sa USING (store, user_id) WHERE cluster <> -1 GROUP BY ALL),
ml AS (UNPIVOT m ON {', '.join(FEATURES)} INTO NAME feature VALUE zc),
mb AS (SELECT store, feature,
              CASE WHEN zc <= lo THEN 1 WHEN zc >= hi THEN 20
                   ELSE least(floor((zc - lo) * 20 / r) + 1, 20) END::INTEGER AS bin,
              list_sort(list(DISTINCT cluster)) AS clusters
       FROM ml JOIN zs USING (store, feature) GROUP BY ALL),
g AS (SELECT store, feature, lo, r, unnest(range(1, 21))::INTEGER AS bin FROM zs)
SELECT g.store, g.feature, g.bin, g.lo + (g.bin - 1) * (g.r / 20) AS lo, g.lo + g.bin * (g.r / 20) AS hi,
       coalesce(c.cnt, 0) AS count, coalesce(mb.clusters, []::INTEGER[]) AS clusters
FROM g LEFT JOIN c USING (store, feature, bin) LEFT JOIN mb USING (store, feature, bin)
"""
