"""Customers' answers to subscription proposals.

An answer belongs to the proposal with its store, user and date. Where a
proposal has several, the latest counts; on a tie an acceptance beats a
refusal. Answers are reduced to one per proposal by a partial aggregate before
any join, so repeated ones cost and change nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.operators.ledger import record_proposals
from cartwheel.schemas import LEDGER_COLUMNS

PROPOSAL = ["store", "user_id", "proposal_date"]


def counting_answers(responses: DataFrame) -> DataFrame:
    """(store, user_id, proposal_date, answer): the answer that counts, as a struct
    with ``accepted`` and ``plan_chosen``; the greatest plan on a further tie."""
    return responses.groupBy(*PROPOSAL).agg(F.max(F.struct("answered_at", "accepted", "plan_chosen")).alias("answer"))


def record_responses(ledger: DataFrame, proposals: DataFrame, responses: DataFrame) -> DataFrame:
    """The ledger after the proposals were recorded and answered.

    An accepted plan becomes active: the plan the customer chose, or the one
    proposed. A refusal ends it. Answers to other proposals than a user's last
    change nothing."""
    recorded = record_proposals(ledger, proposals)
    answers = counting_answers(responses).withColumnRenamed("proposal_date", "date_last_subs_proposal")
    joined = recorded.join(answers, ["store", "user_id", "date_last_subs_proposal"], "left")
    answered = F.coalesce(F.col("subs_plan_sent"), F.lit(False)) & F.col("answer").isNotNull()
    accepted = F.col("answer.accepted")
    plan = F.when(accepted, F.coalesce("answer.plan_chosen", "subs_plan_proposed"))
    new = {"subs_plan_accepted": accepted, "is_subs_plan_active": accepted.cast("int"), "subs_plan_chosen": plan}
    return joined.select(*[F.when(answered, new[c]).otherwise(F.col(c)).alias(c) if c in new else F.col(c) for c in LEDGER_COLUMNS])


def proposal_outcomes(proposals: DataFrame, responses: DataFrame) -> DataFrame:
    """How many proposals were accepted, declined or not answered, per segment and
    deliveries per month (rounded down). Copies of a proposal count once."""
    answered = proposals.distinct().join(counting_answers(responses), PROPOSAL, "left")
    accepted = F.col("answer.accepted")
    counts = answered.groupBy("store", "cluster", F.floor("frequency").cast("int").alias("frequency_band")).agg(
        F.count("*").alias("sent"),
        F.count_if(accepted).alias("accepted"),
        F.count_if(~accepted).alias("declined"),
        F.count_if(accepted.isNull()).alias("unanswered"),
    )
    return counts.withColumn("acceptance_rate", F.col("accepted") / F.col("sent"))


def proposal_effect(ledger: DataFrame, lines: DataFrame, known: int = 90, after: int = 30) -> DataFrame:
    """Share of customers who order within ``after`` days of a proposal, next to the
    share of similar customers without one who do, per (store, cluster).

    Proposals count whose following days are over and whose customer had a line in
    the ``known`` days before. Similar are the cluster's customers who were sent
    nothing and were as active on the proposal's day; a proposal without any is left
    out, as is user 0, which stands for many.

    Between two purchases, a customer is active for some days and about to order on
    the last of them. Counting where these spans begin and end gives the numbers of
    every day, without pairing proposals with customers."""
    day = F.col("order_date").cast("date")
    latest = F.broadcast(lines.groupBy("store").agg(F.max(day).alias("latest")))  # one row a store
    later = F.lead("day").over(Window.partitionBy("store", "user_id").orderBy("day"))
    bought = lines.filter("user_id <> 0").select("store", "user_id", day.alias("day")).distinct().withColumn("next", later)
    spans = bought.withColumn("end", F.least(F.date_add("day", known + 1), "next"))  # first day no longer active, or of another span
    users = ledger.select("store", "user_id", "cluster", "subs_plan_sent", F.col("date_last_subs_proposal").alias("sent")).join(spans, ["store", "user_id"])

    sent = users.filter("subs_plan_sent AND sent >= day AND sent < end").join(latest, "store").filter(F.date_add("sent", after) <= F.col("latest"))
    ordered = F.coalesce(F.col("next") <= F.date_add("sent", after), F.lit(False))
    zero = F.lit(0).cast("bigint")
    proposals = sent.groupBy("store", "cluster", F.col("sent").alias("at")).agg(
        F.count("*").alias("proposals"), F.count_if(ordered).alias("ordered"), zero.alias("active"), zero.alias("ordering")
    )
    soon = F.greatest("day", F.date_sub("next", after))
    soon = F.when(F.col("next").isNotNull() & (soon < F.col("end")), soon)  # null where the next purchase is too far off

    def change(when: Column, active: int, ordering: int) -> Column:
        return F.struct(when.alias("at"), F.lit(active).alias("active"), F.lit(ordering).alias("ordering"))

    ends = F.when(soon.isNotNull(), F.col("end"))
    changes = F.array(change(F.col("day"), 1, 0), change(F.col("end"), -1, 0), change(soon, 0, 1), change(ends, 0, -1))
    others = users.filter("NOT subs_plan_sent").select("store", "cluster", F.inline(changes)).filter("at IS NOT NULL").groupBy("store", "cluster", "at").agg(
        zero.alias("proposals"), zero.alias("ordered"), F.sum("active").alias("active"), F.sum("ordering").alias("ordering")
    )
    # One row a day and kind: small, however many customers a cluster has.
    so_far = Window.partitionBy("store", "cluster").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    days = proposals.unionByName(others).withColumns({c: F.sum(c).over(so_far) for c in ("active", "ordering")})
    total = F.sum("proposals")
    return days.filter("proposals > 0 AND active > 0").groupBy("store", "cluster").agg(
        total.alias("proposals"), (F.sum("ordered") / total).alias("ordered_share"),
        (F.sum(F.col("proposals") * F.col("ordering") / F.col("active")) / total).alias("expected_share"),
    )
