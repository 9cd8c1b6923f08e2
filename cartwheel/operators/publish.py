"""A customer table without single customers, to publish.

Customers are divided until no group can be cut in two that are both large enough.
Each cut is at one value of one trait, so the ranges of different groups never hold
the same customer. Groups too large for a task are cut by Spark, level by level; the
rest are cut to the end in one task each."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.operators.numbering import number_rows, use_checkpoint_dir

#: Fewest customers of a group.
LEAST_CUSTOMERS = 10
#: Groups up to this size are divided in one task; a customer takes 40 bytes there.
TASK_CUSTOMERS = 1 << 18
TRAITS = ["orders_count", "total_spent", "total_items_purchased", "days_since_last_purchase", "lt"]


def divide(values: np.ndarray, least: int) -> Iterator[np.ndarray]:
    """Rows of ``values`` in groups of at least ``least`` that no cut could divide further.

    The trait that varies most, compared with all rows, is cut at or just below its median.
    If neither leaves enough on both sides, no other value does."""
    spread = np.maximum(np.ptp(values, axis=0), 1)
    open_groups = [values]
    while open_groups:
        group = open_groups.pop()
        for trait in np.argsort(-np.ptp(group, axis=0) / spread, kind="stable"):
            column = group[:, trait]
            median = np.partition(column, len(column) // 2)[len(column) // 2]
            cuts = [column < median, column <= median]
            low = max(cuts, key=lambda cut: min(cut.sum(), (~cut).sum()))
            if min(low.sum(), (~low).sum()) >= least:
                open_groups += [group[~low], group[low]]
                break
        else:
            yield group


def _cut_large(groups: DataFrame, large: DataFrame, least: int) -> DataFrame:
    """Each group of ``large`` in two, or marked as ``whole`` if no cut leaves enough on both sides."""
    medians = large.select("store", "part", *[F.col(f"median_{t}") for t in TRAITS])
    known = groups.join(F.broadcast(medians), ["store", "part"], "left")  # a row for each TASK_CUSTOMERS customers at most
    cuts = {f"{t} {sign} median_{t}": (t, sign) for t in TRAITS for sign in ("<", "<=")}
    sides = known.filter(f"median_{TRAITS[0]} IS NOT NULL").groupBy("store", "part").agg(
        *[F.least(F.count_if(F.expr(cut)), F.count_if(~F.expr(cut))).alias(f"side_{i}") for i, cut in enumerate(cuts)]
    )
    best = F.greatest(*[F.struct(F.col(f"side_{i}").alias("side"), F.lit(i).alias("cut")) for i in range(len(cuts))])
    chosen = sides.select("store", "part", best.alias("best"))
    low = F.coalesce(*[F.when(F.col("best.cut") == i, F.expr(cut)) for i, cut in enumerate(cuts)])
    cut = known.join(F.broadcast(chosen), ["store", "part"], "left")
    part = F.when(F.col("best.side") >= least, F.concat("part", F.when(low, "0").otherwise("1"))).otherwise(F.col("part"))
    whole = F.col("whole") | F.coalesce(F.col("best.side") < least, F.lit(False))
    return cut.select("store", part.alias("part"), whole.alias("whole"), *TRAITS)


def publishable_users(users: DataFrame, least: int = LEAST_CUSTOMERS, task_customers: int = TASK_CUSTOMERS) -> DataFrame:
    """One row per group of at least ``least`` customers: its size and the range of each trait.

    Stores with fewer customers have no row. User 0 stands for many and is left out.
    Spend is compared in cents and must stay below 9 * 10^16."""
    cents = (F.col("total_spent") * 100).cast("bigint").alias("total_spent")
    traits = [cents if t == "total_spent" else F.col(t).cast("bigint").alias(t) for t in TRAITS]
    groups = users.filter("user_id <> 0").select("store", F.lit("").alias("part"), F.lit(False).alias("whole"), *traits)
    use_checkpoint_dir(users.sparkSession)
    groups = groups.checkpoint()
    while True:
        medians = [F.percentile_approx(t, 0.5).alias(f"median_{t}") for t in TRAITS]
        sizes = groups.filter("NOT whole").groupBy("store", "part").agg(F.count("*").alias("n"), *medians)
        large = sizes.filter(F.col("n") > max(task_customers, 2 * least)).checkpoint()
        if large.isEmpty():
            break
        groups = _cut_large(groups, large, least).checkpoint()

    ranges = [f"{end}_{t}" for t in TRAITS for end in ("low", "high")]

    def finish(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        found = [
            [*key, piece, len(group), *np.column_stack([group.min(axis=0), group.max(axis=0)]).ravel()]
            for piece, group in enumerate(divide(rows[TRAITS].to_numpy(), least))
        ]
        return pd.DataFrame(found, columns=["store", "part", "piece", "customers", *ranges])

    schema = "store string, part string, piece long, customers long, " + ", ".join(f"{r} long" for r in ranges)
    small = groups.filter("NOT whole").groupBy("store", "part").applyInPandas(finish, schema)
    ends = [f(t).alias(f"{end}_{t}") for t in TRAITS for end, f in (("low", F.min), ("high", F.max))]
    whole = groups.filter("whole").groupBy("store", "part").agg(F.lit(0).cast("bigint").alias("piece"), F.count("*").alias("customers"), *ends)
    found = small.union(whole).filter(F.col("customers") >= least)
    money = {r: (F.col(r).cast("decimal(26,0)") * F.lit("0.01").cast("decimal(2,2)")).cast("decimal(28,2)") for r in ranges if "spent" in r}
    return number_rows(found, ["store"], ["part", "piece"], "group_no").withColumns(money).select("store", "group_no", "customers", *ranges)
