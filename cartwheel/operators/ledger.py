"""The subscription ledger: one row per (store, user_id) carried between days.

Every operator returns a new ledger DataFrame; writers store it as a new
snapshot, never over the one read. All are joins keyed by (store, user_id)
plus column expressions, so each is one shuffle at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.scalars import is_churned
from cartwheel.schemas import LEDGER_COLUMNS, NO_PROPOSAL_DATE, PROPOSAL_TTL_DAYS


def segmented_flags(users: DataFrame, assignments: DataFrame) -> DataFrame:
    """(store, user_id, cluster, is_churned) of the segmented users."""
    return users.join(assignments.select("store", "user_id", "cluster"), ["store", "user_id"]).select(
        "store", "user_id", "cluster", is_churned("days_since_last_purchase").alias("is_churned")
    )


def _defaults() -> dict[str, Column]:
    return {
        "subs_plan_sent": F.lit(False),
        "subs_plan_accepted": F.lit(False),
        "subs_plan_proposed": F.lit(None).cast("string"),
        "subs_plan_chosen": F.lit(None).cast("string"),
        "is_subs_plan_active": F.lit(0).cast("int"),
        "date_last_subs_proposal": F.lit(NO_PROPOSAL_DATE).cast("date"),
    }


def init_ledger(flags: DataFrame) -> DataFrame:
    """A fresh ledger from (store, user_id, cluster, is_churned): nothing sent."""
    return flags.select("store", "user_id", "is_churned", F.col("cluster").cast("int").alias("cluster"), *[
        v.alias(k) for k, v in _defaults().items()
    ]).select(*LEDGER_COLUMNS)


def new_ledger_users(ledger: DataFrame, flags: DataFrame) -> DataFrame:
    """Segmented users with no ledger row."""
    return flags.join(ledger.select("store", "user_id"), ["store", "user_id"], "left_anti").select(
        "store", "user_id", "cluster", "is_churned"
    )


def sync_ledger(ledger: DataFrame, flags: DataFrame) -> DataFrame:
    """Add new segmented users with defaults; refresh every churn flag (null
    when the user is no longer segmented). Cluster is never refreshed."""
    old = ledger.drop("is_churned").withColumn("_in_ledger", F.lit(True))
    new = flags.select("store", "user_id", F.col("cluster").alias("_seg_cluster"), F.col("is_churned").alias("_flag"))
    j = old.join(new, ["store", "user_id"], "full")
    known = F.col("_in_ledger").isNotNull()
    cols = {"is_churned": F.col("_flag"), "cluster": F.when(known, F.col("cluster")).otherwise(F.col("_seg_cluster"))}
    for k, v in _defaults().items():
        cols[k] = F.when(known, F.col(k)).otherwise(v)
    return j.select(*[cols[c].alias(c) if c in cols else F.col(c) for c in LEDGER_COLUMNS])


def latest_proposals(proposals: DataFrame) -> DataFrame:
    """Per (store, user_id): the latest proposal, ties to the greatest message."""
    return proposals.groupBy("store", "user_id").agg(
        F.max(F.struct("proposal_date", "message")).alias("p")
    ).select("store", "user_id", F.col("p.proposal_date").alias("_date"), F.col("p.message").alias("_msg"))


def record_proposals(ledger: DataFrame, proposals: DataFrame) -> DataFrame:
    """Mark users with a proposal as sent, with its text and date. Unknown users
    add nothing; other columns stay. Re-applying the same batch changes nothing."""
    j = ledger.join(latest_proposals(proposals), ["store", "user_id"], "left")
    hit = F.col("_date").isNotNull()
    cols = {
        "subs_plan_sent": F.when(hit, F.lit(True)).otherwise(F.col("subs_plan_sent")),
        "subs_plan_proposed": F.when(hit, F.col("_msg")).otherwise(F.col("subs_plan_proposed")),
        "date_last_subs_proposal": F.when(hit, F.col("_date")).otherwise(F.col("date_last_subs_proposal")),
    }
    return j.select(*[cols[c].alias(c) if c in cols else F.col(c) for c in LEDGER_COLUMNS])


def expire_proposals(ledger: DataFrame, as_of: str, days: int = PROPOSAL_TTL_DAYS) -> DataFrame:
    """Reset sent, unaccepted proposals older than ``days`` as of ``as_of``.

    The condition is evaluated once on the input row and applied to all six
    plan columns in a single projection."""
    stale = (
        (F.col("subs_plan_sent") == F.lit(True))
        & (F.col("subs_plan_accepted") == F.lit(False))
        & (F.datediff(F.lit(as_of).cast("date"), F.col("date_last_subs_proposal")) > F.lit(days))
    )
    stale = F.coalesce(stale, F.lit(False))
    d = _defaults()
    return ledger.select(
        *[F.when(stale, d[c]).otherwise(F.col(c)).alias(c) if c in d else F.col(c) for c in LEDGER_COLUMNS]
    )


def users_to_offer(ledger: DataFrame) -> DataFrame:
    """Not churned (null excludes) and never sent a proposal."""
    return ledger.filter(
        (F.col("is_churned") == F.lit(False)) & (F.col("subs_plan_sent") == F.lit(False))
    ).select("store", "user_id")


def users_pending(ledger: DataFrame) -> DataFrame:
    """Not churned, sent, not accepted; with the day it was sent."""
    return ledger.filter(
        (F.col("is_churned") == F.lit(False))
        & (F.col("subs_plan_sent") == F.lit(True))
        & (F.col("subs_plan_accepted") == F.lit(False))
    ).select("store", "user_id", F.col("date_last_subs_proposal").alias("sent_on"))


def campaign_status(ledger: DataFrame) -> DataFrame:
    """Subscription funnel per (store, ledger cluster)."""
    t = F.lit(True)
    return ledger.groupBy("store", "cluster").agg(
        F.count(F.lit(1)).alias("users"),
        F.count_if(F.col("is_churned") == t).alias("churned"),
        F.count_if(F.col("subs_plan_sent") == t).alias("sent"),
        F.count_if(F.col("subs_plan_accepted") == t).alias("accepted"),
        F.count_if(F.col("is_subs_plan_active") == 1).alias("active"),
        F.count_if(
            (F.col("is_churned") == F.lit(False))
            & (F.col("subs_plan_sent") == t)
            & (F.col("subs_plan_accepted") == F.lit(False))
        ).alias("pending"),
    )
