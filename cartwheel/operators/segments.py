"""Customer segments: k-means fits, saved segmentations and their scores.

The fit (``clusters``) handles all stores at once, on the active, non-outlier
customers' z-scores, until every customer is nearest the mean of its own
cluster; clusters are numbered by ascending centre. Centres are k × 6
numbers per store; they are the only thing that reaches the driver, and are
broadcast to label the customers, so labelling needs no shuffle.

Scores of a labelling (Calinski-Harabasz, Davies-Bouldin, within-cluster sum
of squares) are aggregations keyed by (store, cluster), plus one pass that
measures each row's distance to its (broadcast, k-row) centre.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions.scalars import is_churned
from cartwheel.operators.clusters import fit_clusters
from cartwheel.operators.features import eligible_expr, feature_stats, iqr_filter, standardize, z_expr
from cartwheel.schemas import FEATURES, K_SEGMENTS, TOP_N_PRODUCTS

ZCOLS = [f"z_{c}" for c in FEATURES]
SEED = 42
#: The elbow curve's fits end when a pass lowers their cost by a smaller share.
ELBOW_TOLERANCE = 1e-5

Centres = dict[str, list[tuple[int, list[float]]]]


class SegmentationError(ValueError):
    """A store cannot be segmented (for example, too few eligible customers)."""


# ---------------------------------------------------------------- assignment


def with_nearest(
    points: DataFrame, centres: Centres, column: str = "cluster", names: dict[str, dict[int, int]] | None = None, zcols: list[str] = ZCOLS
) -> DataFrame:
    """``points`` with the label of the nearest centre of the row's store in ``column``.

    ``centres`` maps store → [(label, vector)]; ties go to the lowest label, and
    stores without centres give null. ``names`` gives labels another number.
    The centres come by a broadcast join, so the plan has one expression for
    each centre of a store, however many stores there are."""
    rows = [
        (store, [(int(label), names[store][label] if names else int(label), [float(x) for x in vector]) for label, vector in cs])
        for store, cs in centres.items()
    ]
    table = points.sparkSession.createDataFrame(rows, "store string, _centres array<struct<label:int,name:int,place:array<double>>>")
    options = [F.lit(None).cast("struct<d:double,label:int,name:int>")]
    for i in range(max(map(len, centres.values()), default=0)):
        centre = F.get("_centres", F.lit(i))
        apart = [F.col(z) - centre["place"][j] for j, z in enumerate(zcols)]
        distance = reduce(lambda a, b: a + b, [x * x for x in apart])
        options.append(F.when(centre.isNotNull(), F.struct(distance.alias("d"), centre["label"].alias("label"), centre["name"].alias("name"))))
    joined = points.join(F.broadcast(table), "store", "left")  # k rows' worth of numbers per store
    return joined.withColumn(column, F.array_min(F.array(*options))["name"]).drop("_centres")


def member_means(labelled: DataFrame, label: str = "cluster", zcols: list[str] = ZCOLS) -> Centres:
    """Mean z vector of each (store, label); collected (k rows per store)."""
    rows = (
        labelled.groupBy("store", label)
        .agg(*[F.avg(z).alias(z) for z in zcols])
        .collect()
    )
    out: Centres = {}
    for r in rows:
        out.setdefault(r["store"], []).append((int(r[label]), [float(r[z]) for z in zcols]))
    return {s: sorted(v) for s, v in out.items()}


def _renumber(centres: Centres) -> dict[str, dict[int, int]]:
    """Old label → new label, numbering clusters by ascending centre vector."""
    return {
        s: {lab: i for i, (lab, _) in enumerate(sorted(cs, key=lambda lv: lv[1]))}
        for s, cs in centres.items()
    }


# ---------------------------------------------------------------- fitting


def kmeans(points: DataFrame, k: int = K_SEGMENTS, seed: int = SEED) -> tuple[DataFrame, Centres]:
    """k-means per store over rows with (store, z_… columns), all stores at once.

    Returns the rows with ``cluster`` (0..k-1, numbered by ascending centre)
    and the centres (member means). Raises ``SegmentationError`` when a store
    has fewer than k distinct points or a cluster would be empty.
    """
    points = points.persist()
    try:
        means: Centres = {}
        for (store, _), fit in fit_clusters(points, ZCOLS, [k], seed).items():
            if fit.sizes.sum() < k:
                raise SegmentationError(f"store {store}: {int(fit.sizes.sum())} eligible customers, need at least {k}")
            if len(fit.sizes) < k or not fit.sizes.all():
                raise SegmentationError(f"store {store}: k-means left a cluster empty")
            means[store] = list(enumerate(fit.centres.tolist()))
        mapping = _renumber(means)
        labelled = with_nearest(points, means, names=mapping)
        final = {s: sorted((mapping[s][lab], v) for lab, v in cs) for s, cs in means.items()}
        return labelled, final
    finally:
        points.unpersist()


def segment_users(users: DataFrame, k: int = K_SEGMENTS, seed: int = SEED) -> tuple[DataFrame, DataFrame, Centres]:
    """Refit the segmentation: the user table (without ltv) plus is_churned and
    cluster (−1 outside the clustering population).

    Returns (segmented users, scaler statistics per store, centres).
    """
    stats = feature_stats(users)
    z = standardize(users, stats)
    eligible = z.filter(eligible_expr()).select("store", "user_id", *ZCOLS)
    stores = {r["store"] for r in users.select("store").distinct().collect()}
    if empty := stores - {r["store"] for r in eligible.select("store").distinct().collect()}:
        raise SegmentationError(f"stores without an eligible customer: {', '.join(sorted(empty))}")
    labelled, centres = kmeans(eligible, k, seed)
    labels = labelled.select("store", "user_id", "cluster")
    base = [c for c in users.columns if c != "ltv"]
    seg = users.join(labels, ["store", "user_id"], "left").select(
        *base,
        is_churned("days_since_last_purchase").alias("is_churned"),
        F.coalesce(F.col("cluster"), F.lit(-1)).cast("int").alias("cluster"),
    )
    return seg, stats, centres


def centres_frame(spark, centres: Centres, stats: DataFrame | None = None) -> DataFrame:
    """(store, cluster, feature, z_centre[, centre]) from in-memory centres."""
    rows = [
        (s, int(lab), f, float(v[i]))
        for s, cs in centres.items()
        for lab, v in cs
        for i, f in enumerate(FEATURES)
    ]
    df = spark.createDataFrame(rows, "store string, cluster int, feature string, z_centre double")
    return df if stats is None else to_original_units(df, stats)


def to_original_units(z_centres: DataFrame, stats: DataFrame) -> DataFrame:
    """centre = z_centre · σ + μ (μ when σ is 0), per (store, feature)."""
    long_stats = stats.select(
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
    j = z_centres.join(F.broadcast(long_stats), ["store", "feature"])
    centre = F.when(F.col("sd") == 0, F.col("mu")).otherwise(F.col("z_centre") * F.col("sd") + F.col("mu"))
    return j.select("store", "cluster", "feature", "z_centre", centre.alias("centre"))


# ---------------------------------------------------------------- scores


def wcss(points: DataFrame, label: str = "cluster", zcols: list[str] = ZCOLS) -> DataFrame:
    """Within-cluster sum of squares per store: Σ over clusters of n·Σ var_pop."""
    per = points.groupBy("store", label).agg(
        F.count(F.lit(1)).alias("n"), *[F.var_pop(z).alias(z) for z in zcols]
    )
    w = F.col("n") * reduce(lambda a, b: a + b, [F.col(z) for z in zcols])
    return per.groupBy("store").agg(F.sum(w).alias("wcss"))


def calinski_harabasz(points: DataFrame, label: str = "cluster", zcols: list[str] = ZCOLS) -> DataFrame:
    """(store, n_users, n_clusters, score) of a labelling."""
    per = points.groupBy("store", label).agg(
        F.count(F.lit(1)).alias("n"),
        *[F.avg(z).alias(f"m_{z}") for z in zcols],
        *[F.var_pop(z).alias(f"v_{z}") for z in zcols],
    )
    overall = points.groupBy("store").agg(*[F.avg(z).alias(f"g_{z}") for z in zcols])
    j = per.join(F.broadcast(overall), "store")
    b = F.col("n") * reduce(lambda a, c: a + c, [(F.col(f"m_{z}") - F.col(f"g_{z}")) ** 2 for z in zcols])
    w = F.col("n") * reduce(lambda a, c: a + c, [F.col(f"v_{z}") for z in zcols])
    tot = j.groupBy("store").agg(
        F.sum("n").alias("n_users"),
        F.count(F.lit(1)).cast("int").alias("n_clusters"),
        F.sum(b).alias("B"),
        F.sum(w).alias("W"),
    )
    n, k = F.col("n_users"), F.col("n_clusters")
    score = (
        F.when((k < 2) | (k >= n), F.lit(None).cast("double"))
        .when(F.col("W") == 0, F.lit(1.0))
        .otherwise((F.col("B") / (k - 1)) / (F.col("W") / (n - k)))
    )
    return tot.select("store", "n_users", "n_clusters", score.alias("score"))


def davies_bouldin(points: DataFrame, label: str = "cluster", zcols: list[str] = ZCOLS) -> DataFrame:
    """(store, n_users, n_clusters, score): mean over clusters of the worst
    (s_i + s_j) / ‖c_i − c_j‖; coincident centres contribute 0."""
    cent = points.groupBy("store", label).agg(
        F.count(F.lit(1)).alias("n"), *[F.avg(z).alias(f"c_{z}") for z in zcols]
    )
    # k rows per store.
    dist = reduce(lambda a, c: a + c, [(F.col(z) - F.col(f"c_{z}")) ** 2 for z in zcols])
    spread = (
        points.join(F.broadcast(cent), ["store", label])
        .groupBy("store", label)
        .agg(F.avg(F.sqrt(dist)).alias("s"))
    )
    cs = cent.join(spread, ["store", label])
    a = cs.select("store", F.col(label).alias("i"), F.col("s").alias("si"), *[F.col(f"c_{z}").alias(f"a_{z}") for z in zcols])
    b = cs.select("store", F.col(label).alias("j"), F.col("s").alias("sj"), *[F.col(f"c_{z}").alias(f"b_{z}") for z in zcols])
    sep = F.sqrt(reduce(lambda x, y: x + y, [(F.col(f"a_{z}") - F.col(f"b_{z}")) ** 2 for z in zcols]))
    ratio = F.when(sep == 0, F.lit(0.0)).otherwise((F.col("si") + F.col("sj")) / sep)
    # Centre pairs of one store: k² rows, k = number of clusters.
    worst = (
        a.join(b, "store")
        .filter(F.col("i") != F.col("j"))
        .groupBy("store", "i")
        .agg(F.max(ratio).alias("r"))
    )
    per_store = worst.groupBy("store").agg(F.avg("r").alias("db"))
    sizes = cent.groupBy("store").agg(F.sum("n").alias("n_users"), F.count(F.lit(1)).cast("int").alias("n_clusters"))
    n, k = F.col("n_users"), F.col("n_clusters")
    score = F.when((k < 2) | (k >= n), F.lit(None).cast("double")).otherwise(F.col("db"))
    return sizes.join(per_store, "store", "left").select("store", "n_users", "n_clusters", score.alias("score"))


def for_every_store(scores: DataFrame, users: DataFrame) -> DataFrame:
    """The scores, with a row of no users and no score for stores that lack one."""
    size = [F.coalesce(c, F.lit(0)).cast(t).alias(c) for c, t in (("n_users", "bigint"), ("n_clusters", "int"))]
    return users.select("store").distinct().join(scores, "store", "left").select("store", *size, "score")


def saved_scoring_rows(users: DataFrame, assignments: DataFrame) -> DataFrame:
    """Rows scored for a saved segmentation: assigned (not −1), every feature
    non-null, standardised over exactly these rows."""
    rows = users.join(assignments.select("store", "user_id", "cluster"), ["store", "user_id"]).filter(
        (F.col("cluster") != -1) & reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in FEATURES])
    )
    return standardize(rows, keep=["store", "user_id", "cluster"])


def elbow_curve(users: DataFrame, ks: range = range(1, 11), seed: int = SEED) -> DataFrame:
    """(store, k, wcss): within-cluster sum of squares for each k up to the number of
    users, on Tukey-filtered users standardised over the survivors."""
    kept = iqr_filter(users)
    complete = kept.filter(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in FEATURES]))
    z = standardize(complete, keep=["store", "user_id"]).persist()
    try:
        fits = fit_clusters(z, ZCOLS, ks, seed, tolerance=ELBOW_TOLERANCE)
    finally:
        z.unpersist()
    rows = [(store, k, fit.cost) for (store, k), fit in sorted(fits.items()) if k <= fit.sizes.sum()]
    return users.sparkSession.createDataFrame(rows, "store string, k int, wcss double")


# ---------------------------------------------------------------- saved segmentation


def segmented_users(users: DataFrame, assignments: DataFrame) -> DataFrame:
    """Users of the user table with a saved segment in the same store."""
    return users.join(assignments.select("store", "user_id", "cluster"), ["store", "user_id"])


def segment_centroids(users: DataFrame, assignments: DataFrame) -> DataFrame:
    """Per saved segment (−1 excluded): mean z per feature, and in original units."""
    stats = feature_stats(users)
    z = standardize(users, stats, keep=["store", "user_id"])
    members = z.join(assignments.select("store", "user_id", "cluster"), ["store", "user_id"]).filter(
        F.col("cluster") != -1
    )
    means = members.groupBy("store", "cluster").agg(*[F.avg(z).alias(c) for z, c in zip(ZCOLS, FEATURES)])
    long = means.unpivot(["store", "cluster"], FEATURES, "feature", "z_centre")
    return to_original_units(long, stats)


def segment_means(users: DataFrame, assignments: DataFrame) -> DataFrame:
    """Mean of eight metrics per saved segment, −1 included."""
    from cartwheel.schemas import PROFILE

    seg = segmented_users(users, assignments)
    return seg.groupBy("store", "cluster").agg(
        F.count(F.lit(1)).alias("users"),
        *[F.avg(F.col(c).cast("double")).alias(f"mean_{c}") for c in PROFILE],
    )


def top_products_per_segment(users: DataFrame, assignments: DataFrame, n: int = TOP_N_PRODUCTS) -> DataFrame:
    """Per segment, the n products that are the preferred product of the most users."""
    seg = segmented_users(users, assignments)
    counts = seg.groupBy("store", "cluster", "prefered_product").agg(F.count(F.lit(1)).alias("c"))
    w = Window.partitionBy("store", "cluster").orderBy(F.desc("c"), F.asc("prefered_product"))
    top = counts.withColumn("rn", F.row_number().over(w)).filter(F.col("rn") <= n)
    lists = top.groupBy("store", "cluster").agg(
        F.array_sort(F.collect_list(F.struct("rn", "prefered_product", "c"))).alias("t")
    )
    return lists.select(
        "store",
        "cluster",
        F.transform("t", lambda s: s["prefered_product"]).alias("products"),
        F.transform("t", lambda s: s["c"]).alias("counts"),
    )


def segment_profile(users: DataFrame, assignments: DataFrame) -> DataFrame:
    """One row per segment: size, churn, spend, order size and top products."""
    seg = segmented_users(users, assignments)
    base = seg.groupBy("store", "cluster").agg(
        F.count(F.lit(1)).alias("users"),
        F.count_if(is_churned("days_since_last_purchase")).alias("churned_users"),
        F.avg(F.col("total_spent").cast("double")).alias("mean_total_spent"),
        F.avg("order_size").alias("mean_order_size"),
    )
    tops = top_products_per_segment(users, assignments).select("store", "cluster", F.col("products").alias("top_products"))
    return base.join(tops, ["store", "cluster"], "left").select(
        "store",
        "cluster",
        "users",
        "churned_users",
        (F.col("churned_users") / F.col("users")).alias("churn_share"),
        "mean_total_spent",
        "mean_order_size",
        "top_products",
    )


def saved_centres(centroids: DataFrame) -> Centres:
    """Collect saved segment centres (clusters with no null coordinate).

    The table has clusters × 6 rows per store."""
    wide = (
        centroids.groupBy("store", "cluster")
        .pivot("feature", FEATURES)
        .agg(F.first("z_centre"))
        .collect()
    )
    out: Centres = {}
    for r in wide:
        vec = [r[f] for f in FEATURES]
        if any(v is None for v in vec):
            continue
        out.setdefault(r["store"], []).append((int(r["cluster"]), [float(v) for v in vec]))
    return {s: sorted(v) for s, v in out.items()}


def assign_new_users(users: DataFrame, assignments: DataFrame) -> DataFrame:
    """Users without a saved segment: nearest saved centre, or −1 when not in
    the clustering population or when the store has no usable centre."""
    centres = saved_centres(segment_centroids(users, assignments))
    z = standardize(users, keep=["store", "user_id", "days_since_last_purchase"])
    new = z.join(assignments.select("store", "user_id"), ["store", "user_id"], "left_anti")
    label = F.when(eligible_expr(), F.col("nearest"))
    return with_nearest(new, centres, "nearest").select("store", "user_id", F.coalesce(label, F.lit(-1)).cast("int").alias("cluster"))


def latest_runs(runs: DataFrame) -> DataFrame:
    """One row per store: its latest run that has every feature, with the feature's saved
    mean ``mu_``, deviation ``sd_`` and centres ``centre_0_`` .. as columns."""
    known = runs.filter(F.col("feature").isin(FEATURES))
    whole = known.groupBy("store", "run_date").agg(F.count_distinct("feature").alias("n")).filter(F.col("n") == len(FEATURES))
    latest = known.join(whole.groupBy("store").agg(F.max("run_date").alias("run_date")), ["store", "run_date"])
    labels = [f"centre_{k}" for k in range(K_SEGMENTS)]
    names = {"mean": "mu", "deviation": "sd"} | {c: c for c in labels}
    values = [F.first(F.when(F.col("feature") == f, F.col(c)), ignorenulls=True).alias(f"{n}_{f}") for c, n in names.items() for f in FEATURES]
    return latest.groupBy("store", "run_date").agg(*values)


def place_in_saved_run(users: DataFrame, runs: DataFrame) -> DataFrame:
    """(store, user_id, run_date, cluster): the segment of each user by their store's latest saved run.

    Features are scaled as they were in that run. Churned users, outliers, users with
    a missing feature and users of stores without a run get −1; ties go to the lowest
    segment."""
    placed = users.join(F.broadcast(latest_runs(runs)), "store", "left")  # one row a store
    placed = placed.withColumns({f"z_{c}": z_expr(c) for c in FEATURES})
    distances = []
    for k in range(K_SEGMENTS):
        apart = [F.col(f"z_{c}") - F.col(f"centre_{k}_{c}") for c in FEATURES]
        distances.append(F.struct(reduce(lambda a, b: a + b, [x * x for x in apart]).alias("d"), F.lit(k).alias("k")))
    cluster = F.when(F.col("run_date").isNotNull() & eligible_expr(), F.array_min(F.array(*distances))["k"]).otherwise(-1)
    return placed.select("store", "user_id", "run_date", cluster.cast("int").alias("cluster"))


def segment_drift(ledger: DataFrame, assignments: DataFrame) -> DataFrame:
    """Users whose ledger cluster differs from the saved segmentation."""
    a = assignments.select("store", "user_id", F.col("cluster").alias("saved_cluster"))
    led = ledger.select("store", "user_id", F.col("cluster").alias("ledger_cluster"))
    return led.join(a, ["store", "user_id"]).filter(
        F.col("ledger_cluster") != F.col("saved_cluster")
    ).select("store", "user_id", "ledger_cluster", "saved_cluster")
