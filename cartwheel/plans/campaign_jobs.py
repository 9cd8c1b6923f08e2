"""Subscription campaign jobs: ledger maintenance, proposals and daily runs.

The ledger is state carried between days. Each job writes a new snapshot
(one version per day) under a run folder and never overwrites the snapshot
it read; a rerun of a day adds a newer attempt of that day's version, which
replaces the old one for readers. The campaign week resumes after a stop
from the latest day whose ledger and outbox are both committed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.operators import customers, ledger as led, orders, proposals as prop, responses, segments
from cartwheel.plans.customer_jobs import LAST_BASKET_SQL, USER_TABLE_SQL, materialized_users
from cartwheel.plans.segment_jobs import SEGMENT_MEANS_SQL, TOP_PRODUCTS_PER_SEGMENT_SQL
from cartwheel.schemas import LEDGER, LEDGER_COLUMNS
from cartwheel.session import new_folder, run_folder
from cartwheel.sources import tables
from cartwheel.sources.sinks import is_committed, latest_version, read_snapshot, write_snapshot

DEFAULT_AS_OF = "2025-01-01"
DEFAULT_DAY = "2025-01-02"
WEEK_START = "2025-01-01"
WEEK_END = "2025-01-07"


# ---------------------------------------------------------------- building blocks


class CampaignInputs:
    """Day-independent inputs of a campaign: the segmented users with their
    habits, churn flags, last baskets and per-segment context.

    ``materialize`` writes them once under the run folder and reads them back,
    so the day loop starts from short lineage instead of recomputing the
    customer table for every day.
    """

    def __init__(self, users: DataFrame, lines: DataFrame, assignments: DataFrame):
        seg = segments.segmented_users(users, assignments)
        self.segmented = seg.select(
            "store",
            "user_id",
            "cluster",
            "day_of_week",
            "hour",
            "purchase_freq",
            customers.is_churned("days_since_last_purchase").alias("is_churned"),
        )
        self.baskets = orders.last_basket(lines).select("store", "user_id", "products")
        self.context = prop.segment_context(
            segments.segment_means(users, assignments), segments.top_products_per_segment(users, assignments)
        )

    @property
    def flags(self) -> DataFrame:
        return self.segmented.select("store", "user_id", "cluster", "is_churned")

    def materialize(self, folder: str) -> "CampaignInputs":
        spark = self.segmented.sparkSession
        for name in ("segmented", "baskets", "context"):
            df = getattr(self, name)
            path = new_folder(folder, name)
            df.write.parquet(path)
            setattr(self, name, spark.read.schema(df.schema).parquet(path))
        return self


def saved_inputs(spark: SparkSession, folder: str, root: str | None = None) -> CampaignInputs:
    """Campaign inputs from the saved segmentation; with ``root``, the customer
    table is written there once and read back."""
    lines = tables.order_lines(spark, folder)
    users = customers.user_table(lines) if root is None else materialized_users(spark, folder, root)
    return CampaignInputs(users, lines, tables.segment_assignments(spark, folder))


def candidates(ledger: DataFrame, inputs: CampaignInputs) -> DataFrame:
    """Users to offer who are segmented, with cluster and habits."""
    return inputs.segmented.join(led.users_to_offer(ledger), ["store", "user_id"], "left_semi")


def offer_day(ledger_in: DataFrame, inputs: CampaignInputs, slots: DataFrame, day: str) -> tuple[DataFrame, DataFrame]:
    """One campaign day: returns (outbox, ledger synced with the segmentation).

    Customers are matched with the day's slots first, by a broadcast, so the
    joins behind the outbox only see those whose weekday and hour it is."""
    synced = led.sync_ledger(ledger_in, inputs.flags)
    day_slots = slots.filter(F.to_date("slot_start") == F.lit(day).cast("date"))
    due = prop.due_users(inputs.segmented, prop.first_slots(day_slots), "cluster", "purchase_freq", "is_churned")
    offer = led.users_to_offer(led.sync_ledger(ledger_in, due.select("store", "user_id", "cluster", "is_churned")))
    chosen = due.join(offer, ["store", "user_id"], "left_semi")
    outbox = prop.build_proposals(chosen, inputs.baskets, inputs.context, "slot_start").select(
        "store",
        "user_id",
        "slot_start",
        "cluster",
        "products",
        "frequency",
        "message",
        F.lit(day).cast("date").alias("proposal_date"),
    )
    return outbox, synced


class LedgerStore:
    """Versioned ledger snapshots (one per day) and daily outboxes under a root."""

    def __init__(self, root: str):
        self.root = root

    def ledger_before(self, spark: SparkSession, day: str, base: DataFrame) -> DataFrame:
        """The latest complete ledger snapshot of an earlier day, else ``base``."""
        v = latest_version(spark, f"{self.root}/ledger", before=day)
        return base if v is None else read_snapshot(spark, f"{self.root}/ledger", v, LEDGER).select(*LEDGER_COLUMNS)

    def done(self, spark: SparkSession, day: str) -> bool:
        return all(is_committed(spark, f"{self.root}/{table}", day) for table in ("ledger", "outbox"))

    def ledger(self, spark: SparkSession, day: str) -> DataFrame:
        return read_snapshot(spark, f"{self.root}/ledger", day, LEDGER).select(*LEDGER_COLUMNS)

    def outbox(self, spark: SparkSession, day: str, schema) -> DataFrame:
        return read_snapshot(spark, f"{self.root}/outbox", day, schema)

    def run_day(self, base: DataFrame, inputs: CampaignInputs, slots: DataFrame, day: str) -> DataFrame:
        """Run ``day`` from the latest earlier snapshot; write outbox then ledger."""
        spark = base.sparkSession
        start = self.ledger_before(spark, day, base)
        outbox, synced = offer_day(start, inputs, slots, day)
        write_snapshot(outbox, f"{self.root}/outbox", day)
        sent = read_snapshot(spark, f"{self.root}/outbox", day, outbox.schema)
        after = led.expire_proposals(led.record_proposals(synced, sent), day)
        write_snapshot(after, f"{self.root}/ledger", day)
        return sent


# ---------------------------------------------------------------- ledger jobs


def _write_ledger(df: DataFrame, job: str, version: str) -> DataFrame:
    spark = df.sparkSession
    root = f"{run_folder(spark, job)}/ledger"
    write_snapshot(df.select(*LEDGER_COLUMNS), root, version)
    return read_snapshot(spark, root, version, LEDGER).select(*LEDGER_COLUMNS)


def _flags(spark: SparkSession, folder: str) -> DataFrame:
    users = customers.user_table(tables.order_lines(spark, folder))
    return led.segmented_flags(users, tables.segment_assignments(spark, folder))


def init_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """A fresh ledger for the segmented customers, written as a new snapshot."""
    return _write_ledger(led.init_ledger(_flags(spark, folder)), "init_ledger", "initial")


def sync_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the ledger from the saved segmentation; a new snapshot."""
    synced = led.sync_ledger(tables.ledger(spark, folder), _flags(spark, folder))
    return _write_ledger(synced, "sync_ledger", "synced")


def record_proposals(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the proposals table into the ledger; a new snapshot."""
    rec = led.record_proposals(tables.ledger(spark, folder), tables.proposals(spark, folder))
    return _write_ledger(rec, "record_proposals", "recorded")


def record_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the proposals and customers' answers into the ledger; a new snapshot."""
    answered = responses.record_responses(tables.ledger(spark, folder), tables.proposals(spark, folder), tables.plan_responses(spark, folder))
    return _write_ledger(answered, "record_responses", "answered")


def proposal_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Acceptance rate per segment and frequency band."""
    return responses.proposal_outcomes(tables.proposals(spark, folder), tables.plan_responses(spark, folder))


def proposal_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Whether customers order after a proposal more often than similar ones without."""
    return responses.proposal_effect(tables.ledger(spark, folder), tables.order_lines(spark, folder))


def expire_proposals(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Withdraw stale unanswered proposals as of ``as_of``; a new snapshot."""
    return _write_ledger(led.expire_proposals(tables.ledger(spark, folder), as_of), "expire_proposals", as_of)


def users_to_offer(spark: SparkSession, folder: str) -> DataFrame:
    return led.users_to_offer(tables.ledger(spark, folder))


def users_pending(spark: SparkSession, folder: str) -> DataFrame:
    return led.users_pending(tables.ledger(spark, folder))


def campaign_status(spark: SparkSession, folder: str) -> DataFrame:
    return led.campaign_status(tables.ledger(spark, folder))


def new_ledger_users(spark: SparkSession, folder: str) -> DataFrame:
    return led.new_ledger_users(tables.ledger(spark, folder), _flags(spark, folder))


def lookup_users(spark: SparkSession, folder: str) -> DataFrame:
    """Segmented record of each customer named in the proposals table."""
    users = customers.user_table(tables.order_lines(spark, folder))
    ids = tables.proposals(spark, folder).select("store", "user_id").distinct()
    seg = segments.segmented_users(users, tables.segment_assignments(spark, folder))
    return seg.join(ids, ["store", "user_id"], "left_semi").select(
        *[c for c in users.columns if c != "ltv"],
        customers.is_churned("days_since_last_purchase").alias("is_churned"),
        "cluster",
    )


def ledger_daily_cycle(
    spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF, root: str | None = None
) -> DataFrame:
    """Sync, record the proposals sent up to ``as_of``, then expire as of it.

    Writes the day's snapshot after starting from the latest earlier one
    under ``root`` (a fresh run folder when not given; pass the same folder
    every day to carry the ledger between days)."""
    store = LedgerStore(root or run_folder(spark, "ledger_cycle"))
    start = store.ledger_before(spark, as_of, tables.ledger(spark, folder))
    synced = led.sync_ledger(start, _flags(spark, folder))
    sent = tables.proposals(spark, folder).filter(F.col("proposal_date") <= F.lit(as_of).cast("date"))
    after = led.expire_proposals(led.record_proposals(synced, sent), as_of)
    write_snapshot(after.select(*LEDGER_COLUMNS), f"{store.root}/ledger", as_of)
    return store.ledger(spark, as_of)


# ---------------------------------------------------------------- proposals and campaign days


def build_proposals(spark: SparkSession, folder: str) -> DataFrame:
    """Proposals for every segmented customer the ledger lets us offer."""
    inputs = saved_inputs(spark, folder, run_folder(spark, "build_proposals"))
    cands = candidates(tables.ledger(spark, folder), inputs)
    return prop.build_proposals(cands, inputs.baskets, inputs.context)


def due_users(spark: SparkSession, folder: str) -> DataFrame:
    """Customers to offer matched with the send slots of their usual weekday and hour."""
    inputs = saved_inputs(spark, folder, run_folder(spark, "due_users"))
    cands = candidates(tables.ledger(spark, folder), inputs)
    return prop.due_users(cands, tables.send_slots(spark, folder))


def daily_offer_batch(
    spark: SparkSession, folder: str, day: str = DEFAULT_DAY, root: str | None = None
) -> DataFrame:
    """One campaign day with the saved segmentation; returns the outbox.

    The day's outbox and ledger snapshot go under ``root``, starting from
    the latest earlier snapshot there (or the ledger table)."""
    root = root or run_folder(spark, "offer_day")
    inputs = saved_inputs(spark, folder, root).materialize(f"{root}/inputs")
    store = LedgerStore(root)
    return store.run_day(tables.ledger(spark, folder), inputs, tables.send_slots(spark, folder), day)


def campaign_days(slots: DataFrame, first: str, last: str) -> list[str]:
    """Days between ``first`` and ``last`` that have slots (one row per day)."""
    days = (
        slots.select(F.to_date("slot_start").alias("d"))
        .filter((F.col("d") >= F.lit(first).cast("date")) & (F.col("d") <= F.lit(last).cast("date")))
        .distinct()
        .collect()
    )
    return sorted(r["d"].isoformat() for r in days)


def run_campaign(
    base: DataFrame,
    inputs: CampaignInputs,
    slots: DataFrame,
    root: str,
    first: str = WEEK_START,
    last: str = WEEK_END,
    stop_after: str | None = None,
) -> DataFrame:
    """Run each day with slots in order, skipping days already committed.

    ``stop_after`` ends the run after that day (as a stop would); calling
    again with the same ``root`` resumes from the latest complete day.
    Returns the ledger after the last day run.
    """
    spark = base.sparkSession
    store = LedgerStore(root)
    days = campaign_days(slots, first, last)
    for day in days:
        if not store.done(spark, day):
            store.run_day(base, inputs, slots, day)
        if stop_after is not None and day >= stop_after:
            return store.ledger(spark, day)
    return store.ledger(spark, days[-1]) if days else base


def campaign_week_restart(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The campaign over the week of send slots, resumable day by day.

    Calling again with the same ``root`` after a stop skips the days already
    committed there and continues from the latest complete one."""
    root = root or run_folder(spark, "campaign_week")
    inputs = saved_inputs(spark, folder, root).materialize(f"{root}/inputs")
    return run_campaign(tables.ledger(spark, folder), inputs, tables.send_slots(spark, folder), root)


def fresh_inputs(users: DataFrame, lines: DataFrame) -> tuple[CampaignInputs, DataFrame]:
    """Refit the segmentation and build campaign inputs from it."""
    seg, _, _ = segments.segment_users(users)
    labels = seg.select("store", "user_id", "cluster")
    return CampaignInputs(users, lines, labels), labels


def run_campaign_day(spark: SparkSession, folder: str, day: str = DEFAULT_DAY) -> DataFrame:
    """The full daily job: rebuild the customer table, refit the segmentation,
    sync the ledger, propose to due customers, record and expire."""
    root = run_folder(spark, "campaign_day")
    lines = tables.order_lines(spark, folder)
    users = materialized_users(spark, folder, root)
    inputs, _ = fresh_inputs(users, lines)
    inputs.materialize(f"{root}/inputs")
    return LedgerStore(root).run_day(tables.ledger(spark, folder), inputs, tables.send_slots(spark, folder), day)


def orders_to_proposals(spark: SparkSession, folder: str) -> DataFrame:
    """Orders → customer table → fresh segmentation → proposals for every
    active customer who has not been sent one."""
    root = run_folder(spark, "orders_to_proposals")
    lines = tables.order_lines(spark, folder)
    users = materialized_users(spark, folder, root)
    inputs, _ = fresh_inputs(users, lines)
    inputs.materialize(f"{root}/inputs")
    synced = led.sync_ledger(tables.ledger(spark, folder), inputs.flags)
    return prop.build_proposals(candidates(synced, inputs), inputs.baskets, inputs.context)


# ---------------------------------------------------------------- reference SQL (DuckDB)

_LG = "lg AS (SELECT DISTINCT * FROM ledger)"
_SEG = f"""u AS ({USER_TABLE_SQL}), sa AS (SELECT DISTINCT * FROM segment_assignments),
seg AS (SELECT u.*, sa.cluster, u.days_since_last_purchase > 90 AS is_churned
        FROM u JOIN sa USING (store, user_id))"""
_COLS = ", ".join(LEDGER_COLUMNS)

INIT_LEDGER_SQL = f"""
WITH {_SEG}
SELECT store, user_id, is_churned, cluster, false AS subs_plan_sent, false AS subs_plan_accepted,
       NULL::VARCHAR AS subs_plan_proposed, NULL::VARCHAR AS subs_plan_chosen,
       0 AS is_subs_plan_active, DATE '2000-01-01' AS date_last_subs_proposal
FROM seg
"""


def _sync_sql(src: str) -> str:
    return f"""
SELECT coalesce(l.store, s.store) AS store, coalesce(l.user_id, s.user_id) AS user_id,
       s.is_churned, CASE WHEN l.user_id IS NOT NULL THEN l.cluster ELSE s.cluster END AS cluster,
       CASE WHEN l.user_id IS NOT NULL THEN l.subs_plan_sent ELSE false END AS subs_plan_sent,
       CASE WHEN l.user_id IS NOT NULL THEN l.subs_plan_accepted ELSE false END AS subs_plan_accepted,
       CASE WHEN l.user_id IS NOT NULL THEN l.subs_plan_proposed END AS subs_plan_proposed,
       CASE WHEN l.user_id IS NOT NULL THEN l.subs_plan_chosen END AS subs_plan_chosen,
       CASE WHEN l.user_id IS NOT NULL THEN l.is_subs_plan_active ELSE 0 END AS is_subs_plan_active,
       CASE WHEN l.user_id IS NOT NULL THEN l.date_last_subs_proposal ELSE DATE '2000-01-01' END
         AS date_last_subs_proposal
FROM {src} l FULL JOIN seg s ON l.store = s.store AND l.user_id = s.user_id
"""


def _record_sql(src: str, props: str) -> str:
    return f"""
SELECT l.store, l.user_id, l.is_churned, l.cluster,
       CASE WHEN q.d IS NOT NULL THEN true ELSE l.subs_plan_sent END AS subs_plan_sent,
       l.subs_plan_accepted,
       CASE WHEN q.d IS NOT NULL THEN q.m ELSE l.subs_plan_proposed END AS subs_plan_proposed,
       l.subs_plan_chosen, l.is_subs_plan_active,
       CASE WHEN q.d IS NOT NULL THEN q.d ELSE l.date_last_subs_proposal END AS date_last_subs_proposal
FROM {src} l LEFT JOIN (
  SELECT store, user_id, proposal_date AS d, message AS m FROM (
    SELECT store, user_id, proposal_date, message, row_number() OVER (
      PARTITION BY store, user_id ORDER BY proposal_date DESC, message DESC) AS rn
    FROM {props}) WHERE rn = 1
) q ON q.store = l.store AND q.user_id = l.user_id
"""


def _expire_sql(src: str, as_of: str) -> str:
    stale = (
        f"coalesce(subs_plan_sent AND NOT subs_plan_accepted AND "
        f"(DATE '{as_of}' - date_last_subs_proposal) > 30, false)"
    )
    return f"""
SELECT store, user_id, is_churned, cluster,
       CASE WHEN {stale} THEN false ELSE subs_plan_sent END AS subs_plan_sent,
       CASE WHEN {stale} THEN false ELSE subs_plan_accepted END AS subs_plan_accepted,
       CASE WHEN {stale} THEN NULL ELSE subs_plan_proposed END AS subs_plan_proposed,
       CASE WHEN {stale} THEN NULL ELSE subs_plan_chosen END AS subs_plan_chosen,
       CASE WHEN {stale} THEN 0 ELSE is_subs_plan_active END AS is_subs_plan_active,
       CASE WHEN {stale} THEN DATE '2000-01-01' ELSE date_last_subs_proposal END AS date_last_subs_proposal
FROM {src}
"""


SYNC_LEDGER_SQL = f"WITH {_LG}, {_SEG} {_sync_sql('lg')}"
RECORD_PROPOSALS_SQL = f"WITH {_LG} {_record_sql('lg', 'proposals')}"

_ANSWERS = """answers AS (
  SELECT DISTINCT ON (store, user_id, proposal_date) * FROM plan_responses
  ORDER BY store, user_id, proposal_date, answered_at DESC, accepted DESC, plan_chosen DESC NULLS LAST)"""
RECORD_RESPONSES_SQL = f"""
WITH {_LG}, {_ANSWERS}, recorded AS ({_record_sql('lg', 'proposals')})
SELECT r.* REPLACE (
  CASE WHEN a.store IS NULL THEN subs_plan_accepted ELSE a.accepted END AS subs_plan_accepted,
  CASE WHEN a.store IS NULL THEN subs_plan_chosen WHEN a.accepted THEN coalesce(a.plan_chosen, subs_plan_proposed) END AS subs_plan_chosen,
  CASE WHEN a.store IS NULL THEN is_subs_plan_active ELSE a.accepted::INT END AS is_subs_plan_active)
FROM recorded r LEFT JOIN answers a
  ON r.subs_plan_sent AND a.store = r.store AND a.user_id = r.user_id AND a.proposal_date = r.date_last_subs_proposal
"""
PROPOSAL_OUTCOMES_SQL = f"""
WITH {_ANSWERS}
SELECT store, cluster, floor(frequency)::INT AS frequency_band, count(*) AS sent,
       count(*) FILTER (WHERE accepted) AS accepted, count(*) FILTER (WHERE NOT accepted) AS declined,
       count(*) FILTER (WHERE accepted IS NULL) AS unanswered, count(*) FILTER (WHERE accepted) / count(*) AS acceptance_rate
FROM (SELECT DISTINCT * FROM proposals) LEFT JOIN answers USING (store, user_id, proposal_date)
GROUP BY ALL
"""
PROPOSAL_EFFECT_SQL = """
WITH days AS (SELECT DISTINCT store, user_id, order_date::DATE AS day FROM order_lines WHERE user_id <> 0),
latest AS (SELECT store, max(order_date)::DATE AS latest FROM order_lines GROUP BY store),
users AS (SELECT DISTINCT store, user_id, cluster, subs_plan_sent, date_last_subs_proposal::DATE AS sent FROM ledger),
wanted AS (SELECT DISTINCT u.store, cluster, sent FROM users u JOIN latest l ON l.store = u.store AND sent + 30 <= latest WHERE subs_plan_sent),
known AS (SELECT w.store, w.cluster, w.sent, u.user_id, u.subs_plan_sent, bool_or(day > w.sent) AS orders
  FROM wanted w JOIN users u ON u.store = w.store AND u.cluster = w.cluster AND (NOT u.subs_plan_sent OR u.sent = w.sent)
  JOIN days d ON d.store = u.store AND d.user_id = u.user_id AND day BETWEEN w.sent - 90 AND w.sent + 30
  GROUP BY ALL HAVING bool_or(day <= w.sent)),
others AS (SELECT store, cluster, sent, avg(orders::INT) AS share FROM known WHERE NOT subs_plan_sent GROUP BY ALL)
SELECT store, cluster, count(*) AS proposals, avg(orders::INT) AS ordered_share, avg(share) AS expected_share
FROM known JOIN others USING (store, cluster, sent) WHERE subs_plan_sent GROUP BY ALL
"""
EXPIRE_PROPOSALS_SQL = f"WITH {_LG} {_expire_sql('lg', DEFAULT_AS_OF)}"

USERS_TO_OFFER_SQL = f"""
WITH {_LG} SELECT store, user_id FROM lg WHERE is_churned = false AND subs_plan_sent = false
"""

USERS_PENDING_SQL = f"""
WITH {_LG}
SELECT store, user_id, date_last_subs_proposal AS sent_on FROM lg
WHERE is_churned = false AND subs_plan_sent = true AND subs_plan_accepted = false
"""

CAMPAIGN_STATUS_SQL = f"""
WITH {_LG}
SELECT store, cluster, count(*) AS users,
       count(*) FILTER (WHERE is_churned) AS churned,
       count(*) FILTER (WHERE subs_plan_sent) AS sent,
       count(*) FILTER (WHERE subs_plan_accepted) AS accepted,
       count(*) FILTER (WHERE is_subs_plan_active = 1) AS active,
       count(*) FILTER (WHERE is_churned = false AND subs_plan_sent AND NOT subs_plan_accepted) AS pending
FROM lg GROUP BY store, cluster
"""

NEW_LEDGER_USERS_SQL = f"""
WITH {_LG}, {_SEG}
SELECT store, user_id, cluster, is_churned FROM seg
WHERE NOT EXISTS (SELECT 1 FROM lg WHERE lg.store = seg.store AND lg.user_id = seg.user_id)
"""

LOOKUP_USERS_SQL = f"""
WITH {_SEG}
SELECT store, user_id, days_since_last_purchase, day_of_week, hour, orders_count, total_spent,
       average_purchase_value, purchase_freq, prefered_product, total_items_purchased, order_size,
       lt, is_churned, cluster
FROM seg WHERE EXISTS (SELECT 1 FROM proposals p WHERE p.store = seg.store AND p.user_id = seg.user_id)
"""

LEDGER_DAILY_CYCLE_SQL = f"""
WITH {_LG}, {_SEG},
synced AS ({_sync_sql('lg')}),
recorded AS ({_record_sql('synced', f"(SELECT * FROM proposals WHERE proposal_date <= DATE '{DEFAULT_AS_OF}')")})
{_expire_sql('recorded', DEFAULT_AS_OF)}
"""

_MESSAGE = (
    "printf('Hello customer %d: we suggest a subscription with %.1f deliveries per month of %s.', "
    "user_id, frequency, CASE WHEN len(products) = 0 THEN 'our favourites for you (no products yet)' "
    "ELSE 'products ' || array_to_string(products, ', ') END)"
)

_CONTEXT = f"""ctx AS (
  SELECT m.store, m.cluster, m.mean_order_size, t.products AS top
  FROM ({SEGMENT_MEANS_SQL}) m LEFT JOIN ({TOP_PRODUCTS_PER_SEGMENT_SQL}) t USING (store, cluster)
), bk AS ({LAST_BASKET_SQL})"""


def _proposals_sql(cands: str) -> str:
    """Proposal rows for a candidate relation with (store, user_id, cluster, purchase_freq)."""
    return f"""
SELECT store, user_id, cluster, products, frequency, {_MESSAGE} AS message FROM (
  SELECT c.store, c.user_id, c.cluster,
         CASE WHEN len(coalesce(bk.products, []::BIGINT[])) < ctx.mean_order_size
              THEN list_concat(coalesce(bk.products, []::BIGINT[]),
                     list_filter(coalesce(ctx.top, []::BIGINT[]),
                                 lambda p: NOT list_contains(coalesce(bk.products, []::BIGINT[]), p))
                     [1:(floor(ctx.mean_order_size)::BIGINT + 1 - len(coalesce(bk.products, []::BIGINT[])))])
              ELSE coalesce(bk.products, []::BIGINT[]) END AS products,
         round_even(c.purchase_freq * 2, 0) / 2 AS frequency
  FROM {cands} c
  LEFT JOIN bk ON bk.store = c.store AND bk.user_id = c.user_id
  LEFT JOIN ctx ON ctx.store = c.store AND ctx.cluster = c.cluster)
"""


def _candidates_sql(src: str) -> str:
    return f"""(SELECT seg.* FROM seg WHERE EXISTS (
  SELECT 1 FROM {src} l WHERE l.store = seg.store AND l.user_id = seg.user_id
  AND l.is_churned = false AND l.subs_plan_sent = false))"""


BUILD_PROPOSALS_SQL = f"""
WITH {_LG}, {_SEG}, {_CONTEXT}
{_proposals_sql(_candidates_sql('lg'))}
"""

_SLOTS = "sl AS (SELECT DISTINCT store, slot_start FROM send_slots)"

DUE_USERS_SQL = f"""
WITH {_LG}, {_SEG}, {_SLOTS}
SELECT c.store, c.user_id, sl.slot_start
FROM {_candidates_sql('lg')} c JOIN sl
  ON sl.store = c.store AND dayname(sl.slot_start) = c.day_of_week AND hour(sl.slot_start) = c.hour
"""


def _outbox_sql(src: str, day: str) -> str:
    return f"""
SELECT p.store, p.user_id, d.slot_start, p.cluster, p.products, p.frequency, p.message,
       DATE '{day}' AS proposal_date
FROM ({_proposals_sql(_candidates_sql(src))}) p
JOIN (SELECT c.store, c.user_id, min(sl.slot_start) AS slot_start
      FROM {_candidates_sql(src)} c JOIN sl
        ON sl.store = c.store AND dayname(sl.slot_start) = c.day_of_week
       AND hour(sl.slot_start) = c.hour AND CAST(sl.slot_start AS DATE) = DATE '{day}'
      GROUP BY ALL) d USING (store, user_id)
"""


DAILY_OFFER_BATCH_SQL = f"""
WITH {_LG}, {_SEG}, {_CONTEXT}, {_SLOTS}, synced AS ({_sync_sql('lg')})
{_outbox_sql('synced', DEFAULT_DAY)}
"""


def _week_sql() -> str:
    days = []
    d = dt.date.fromisoformat(WEEK_START)
    while d <= dt.date.fromisoformat(WEEK_END):
        days.append(d.isoformat())
        d += dt.timedelta(days=1)
    ctes = [f"{_LG}", _SEG, _CONTEXT, _SLOTS, f"l0 AS ({_sync_sql('lg')})"]
    for i, day in enumerate(days, start=1):
        prev = f"l{i - 1}"
        has = f"EXISTS (SELECT 1 FROM sl WHERE CAST(sl.slot_start AS DATE) = DATE '{day}')"
        ctes.append(f"o{i} AS ({_outbox_sql(prev, day)})")
        ctes.append(f"r{i} AS ({_record_sql(prev, f'o{i}')})")
        ctes.append(f"e{i} AS ({_expire_sql(f'r{i}', day)})")
        ctes.append(
            f"l{i} AS (SELECT * FROM e{i} WHERE {has} UNION ALL SELECT * FROM {prev} WHERE NOT {has})"
        )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT {_COLS} FROM l{len(days)}"


CAMPAIGN_WEEK_RESTART_SQL = _week_sql()
