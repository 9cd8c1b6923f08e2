"""Features, profiles and segments: reference SQL, worked examples, invariants."""

from __future__ import annotations

from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartwheel.operators import customers, features, profiling, segments
from cartwheel.plans import segment_jobs as jobs
from cartwheel.schemas import FEATURES
from cartwheel.sources import tables
from compare import assert_matches_sql

SQL_CASES = [
    (jobs.standardize_features, jobs.STANDARDIZE_FEATURES_SQL),
    (jobs.zscore_inliers, jobs.ZSCORE_INLIERS_SQL),
    (jobs.clustering_population, jobs.CLUSTERING_POPULATION_SQL),
    (jobs.iqr_filter, jobs.IQR_FILTER_SQL),
    (jobs.column_info, jobs.COLUMN_INFO_SQL),
    (jobs.describe_users, jobs.DESCRIBE_USERS_SQL),
    (jobs.histograms, jobs.HISTOGRAMS_SQL),
    (jobs.density_curves, jobs.DENSITY_CURVES_SQL),
    (jobs.box_stats, jobs.BOX_STATS_SQL),
    (jobs.correlation_matrix, jobs.CORRELATION_MATRIX_SQL),
    (jobs.segment_centroids, jobs.SEGMENT_CENTROIDS_SQL),
    (jobs.segment_means, jobs.SEGMENT_MEANS_SQL),
    (jobs.top_products_per_segment, jobs.TOP_PRODUCTS_PER_SEGMENT_SQL),
    (jobs.segment_profile, jobs.SEGMENT_PROFILE_SQL),
    (jobs.calinski_harabasz_saved, jobs.CALINSKI_HARABASZ_SAVED_SQL),
    (jobs.davies_bouldin_saved, jobs.DAVIES_BOULDIN_SAVED_SQL),
    (jobs.assign_new_users, jobs.ASSIGN_NEW_USERS_SQL),
    (jobs.segment_drift, jobs.SEGMENT_DRIFT_SQL),
    (jobs.feature_histograms_with_centroids, jobs.FEATURE_HISTOGRAMS_WITH_CENTROIDS_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=lambda x: getattr(x, "__name__", "sql"))
def test_job_matches_reference_sql(spark, small, job, sql):
    assert_matches_sql(job(spark, small), small, sql)


def _one_feature(spark, values, labels=None):
    rows = [("s", i, float(v), 0 if labels is None else labels[i]) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "store string, user_id bigint, x double, cluster int")


def test_population_sigma_flags_exact_three(spark):
    df = _one_feature(spark, [0] * 9 + [10])
    z = features.standardize(df, cols=["x"], keep=["user_id"])
    got = {r["user_id"]: r["z_x"] for r in z.collect()}
    assert got[9] == pytest.approx(3.0)
    flags = {r["user_id"]: r["ok"] for r in z.select("user_id", features.inlier_expr(["x"]).alias("ok")).collect()}
    assert flags[9] is False and flags[0] is True


def test_iqr_fence_examples(spark):
    keep = features.iqr_filter(_one_feature(spark, [1, 2, 3, 4, 7]), cols=["x"])
    assert keep.count() == 5
    drop = features.iqr_filter(_one_feature(spark, [1, 2, 3, 4, 8]), cols=["x"])
    assert sorted(r["x"] for r in drop.collect()) == [1, 2, 3, 4]


def test_quartiles_interpolate(spark):
    df = _one_feature(spark, [1, 2, 3, 4]).withColumn("column_name", F.lit("x")).withColumnRenamed("x", "value")
    q = features.quartiles(df, ["store", "column_name"]).collect()[0]
    assert (q["q25"], q["q50"], q["q75"]) == pytest.approx((1.75, 2.5, 3.25))


def test_scores_of_worked_example(spark):
    df = _one_feature(spark, [0, 2, 10, 12], [0, 0, 1, 1])
    z = features.standardize(df, cols=["x"], keep=["store", "user_id", "cluster"])
    ch = segments.calinski_harabasz(z, zcols=["z_x"]).collect()[0]
    db = segments.davies_bouldin(z, zcols=["z_x"]).collect()[0]
    assert ch["score"] == pytest.approx(50.0)
    assert db["score"] == pytest.approx(0.2)
    w1 = segments.wcss(z.withColumn("cluster", F.lit(0)), zcols=["z_x"]).collect()[0]["wcss"]
    w2 = segments.wcss(z, zcols=["z_x"]).collect()[0]["wcss"]
    assert w1 == pytest.approx(4.0)
    assert w2 == pytest.approx(0.153846, abs=1e-6)


def test_segment_users_invariants(spark, small):
    users = customers.user_table(tables.order_lines(spark, small))
    seg, stats, centres = segments.segment_users(users)
    seg = seg.cache()
    assert seg.count() == users.count()
    pop = features.clustering_population(users)
    labelled = seg.filter(F.col("cluster") != -1).select("store", "user_id")
    assert labelled.subtract(pop).count() == 0 and pop.subtract(labelled).count() == 0
    z = features.standardize(users, stats, keep=["store", "user_id"]).join(
        seg.select("store", "user_id", "cluster"), ["store", "user_id"]
    ).filter(F.col("cluster") != -1)
    means = segments.member_means(z)
    for store, cs in means.items():
        assert [lab for lab, _ in cs] == [0, 1, 2, 3]
        vectors = [v for _, v in cs]
        assert vectors == sorted(vectors)
    nearest = segments.with_nearest(z, means, "n")
    assert nearest.filter(F.col("n") != F.col("cluster")).count() == 0


def test_planted_blobs_are_recovered(spark):
    # Invented, well-separated groups of customers in one store.
    rows = []
    for g, centre in enumerate([-6.0, -2.0, 2.0, 6.0]):
        for i in range(30):
            v = centre + (i % 5) * 0.01
            rows.append(("s", g * 100 + i, *([v] * 6), g))
    cols = ", ".join(f"z_{c} double" for c in FEATURES)
    df = spark.createDataFrame(rows, f"store string, user_id bigint, {cols}, truth int")
    labelled, _ = segments.kmeans(df)
    pairs = {(r["truth"], r["cluster"]) for r in labelled.select("truth", "cluster").distinct().collect()}
    assert pairs == {(0, 0), (1, 1), (2, 2), (3, 3)}


def test_elbow_curve_shape(spark, small):
    users = customers.user_table(tables.order_lines(spark, small))
    curve = segments.elbow_curve(users, ks=range(1, 4)).collect()
    by_store = {}
    for r in curve:
        by_store.setdefault(r["store"], {})[r["k"]] = r["wcss"]
    for ks in by_store.values():
        assert ks[1] >= ks[2] >= 0


def test_approx_describe_within_rank_error(spark, small):
    users = customers.user_table(tables.order_lines(spark, small))
    approx = {(r["store"], r["column_name"]): r for r in profiling.describe(users, approx=True).collect()}
    long = profiling.profiled_long(users).filter(F.col("value").isNotNull())
    values = {}
    for r in long.collect():
        values.setdefault((r["store"], r["column_name"]), []).append(r["value"])
    for key, vals in values.items():
        n = len(vals)
        for q, p in (("q25", 0.25), ("q50", 0.5), ("q75", 0.75)):
            v = approx[key][q]
            below = sum(x < v for x in vals) + sum(x == v for x in vals)
            above = sum(x > v for x in vals) + sum(x == v for x in vals)
            assert below >= (n - 1) * p - 0.01 * n
            assert above >= n - 1 - (n - 1) * p - 0.01 * n


def test_correlation_diagonal_and_symmetry(spark, small):
    users = customers.user_table(tables.order_lines(spark, small))
    cells = {(r["store"], r["column_a"], r["column_b"]): r["correlation"] for r in profiling.correlation_matrix(users).collect()}
    for (s, a, b), r in cells.items():
        if r is not None:
            assert cells[(s, b, a)] == pytest.approx(r)
            if a == b:
                assert r == pytest.approx(1.0)
