"""Generated order lines checked against brute-force Python, and score formulas
checked against NumPy on random points."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict
from decimal import Decimal

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cartwheel.operators import customers, segments
from cartwheel.schemas import ORDER_LINES

DAY0 = dt.datetime(2024, 1, 1)


@st.composite
def order_lines(draw):
    """Small order-line tables with nulls, repeated lines and ties."""
    n = draw(st.integers(min_value=1, max_value=25))
    rows = []
    for seq in range(1, n + 1):
        store = draw(st.sampled_from(["a", "b"]))
        oid = draw(st.one_of(st.none(), st.integers(1, 6)))
        when = DAY0 + dt.timedelta(hours=draw(st.integers(0, 24 * 200)))
        uid = draw(st.integers(0, 4))
        pid = draw(st.integers(0, 5))
        amount = draw(st.one_of(st.none(), st.integers(1, 4)))
        price = draw(st.one_of(st.none(), st.integers(0, 500).map(lambda c: Decimal(c) / 4)))
        taste = None if pid == 0 else f"p{pid}"
        rows.append((seq, store, oid, when, uid, pid, taste, amount, price))
        if draw(st.booleans()) and len(rows) < 30:
            rows.append((seq + 1000, *rows[-1][1:]))
    return rows


def _days(a, b):
    return int((b - a).total_seconds() // 86400)


def brute_users(rows):
    out = {}
    stores = {r[1] for r in rows}
    for s in stores:
        lines = [r for r in rows if r[1] == s]
        latest = max(r[3] for r in lines)
        headers = {}
        for r in sorted(lines, key=lambda r: r[0]):
            headers.setdefault(r[2], r)
        by_user = defaultdict(list)
        for h in headers.values():
            by_user[h[4]].append(h)
        for u, hs in by_user.items():
            mine = [r for r in lines if r[4] == u]
            days = Counter(h[3].strftime("%A") for h in hs)
            top = max(days.values())
            hours = Counter(h[3].hour for h in hs)
            first, last = min(h[3] for h in hs), max(h[3] for h in hs)
            lt = _days(first, last)
            spent = sum((r[8] for r in mine if r[2] is not None and r[8] is not None), Decimal(0))
            amounts = [r[7] for r in mine if r[7] is not None]
            prod = Counter(r[5] for r in mine)
            best = max(prod.values())
            out[(s, u)] = (
                _days(last, latest),
                min(d for d, c in days.items() if c == top),
                min(h for h, c in hours.items() if c == max(hours.values())),
                len(hs),
                float(spent),
                len(hs) / (lt / 30 + 1),
                min(p for p, c in prod.items() if c == best),
                sum(amounts),
                (sum(amounts) / len(amounts)) if amounts else None,
                lt,
            )
    return out


def brute_products(rows):
    out = {}
    for s in {r[1] for r in rows}:
        lines = [r for r in rows if r[1] == s]
        weights = defaultdict(int)
        orders = defaultdict(list)
        for r in lines:
            if r[2] is not None:
                orders[r[2]].append(r[5])
        for items in orders.values():
            for a in set(items):
                for b in items:
                    if b != a:
                        weights[(a, b)] += 1
        for p in {r[5] for r in lines}:
            mine = [r for r in lines if r[5] == p]
            named = [r for r in mine if r[6] is not None]
            priced = [r for r in mine if r[8] is not None]
            buyers = Counter(r[4] for r in mine)
            repeat = sum(1 for c in buyers.values() if c > 1)
            partners = {b: w for (a, b), w in weights.items() if a == p}
            partner = None
            if partners:
                top = max(partners.values())
                partner = min(b for b, w in partners.items() if w == top)
            out[(s, p)] = (
                max(named, key=lambda r: r[0])[6] if named else None,
                float(max(priced, key=lambda r: (r[3], r[0]))[8]) if priced else None,
                len(mine),
                repeat or None,
                partner,
            )
    return out


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=order_lines())
def test_user_table_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, ORDER_LINES)
    got = {}
    for r in customers.user_table(df).collect():
        got[(r["store"], r["user_id"])] = (
            r["days_since_last_purchase"],
            r["day_of_week"],
            r["hour"],
            r["orders_count"],
            float(r["total_spent"]),
            r["purchase_freq"],
            r["prefered_product"],
            r["total_items_purchased"],
            r["order_size"],
            r["lt"],
        )
    want = brute_users(rows)
    assert got.keys() == want.keys()
    for k in want:
        for g, w in zip(got[k], want[k]):
            assert g == pytest.approx(w) if isinstance(w, float) else g == w, (k, got[k], want[k])


def _numpy_scores(x, labels):
    ks = sorted(set(labels))
    centres = {k: x[labels == k].mean(axis=0) for k in ks}
    overall = x.mean(axis=0)
    b = sum((labels == k).sum() * ((centres[k] - overall) ** 2).sum() for k in ks)
    w = sum(((x[labels == k] - centres[k]) ** 2).sum() for k in ks)
    n, k = len(x), len(ks)
    ch = 1.0 if w == 0 else (b / (k - 1)) / (w / (n - k))
    spread = {c: np.sqrt(((x[labels == c] - centres[c]) ** 2).sum(axis=1)).mean() for c in ks}
    worst = []
    for i in ks:
        ratios = []
        for j in ks:
            if i != j:
                d = np.sqrt(((centres[i] - centres[j]) ** 2).sum())
                ratios.append(0.0 if d == 0 else (spread[i] + spread[j]) / d)
        worst.append(max(ratios))
    return ch, float(np.mean(worst)), w


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_cluster_scores_match_numpy(spark, seed):
    rng = np.random.default_rng(seed)
    n = 40
    x = rng.normal(size=(n, 6)) + rng.integers(0, 3, size=(n, 1)) * 3
    labels = rng.integers(0, 4, size=n)
    rows = [("s", i, int(labels[i]), *map(float, x[i])) for i in range(n)]
    cols = ", ".join(f"{z} double" for z in segments.ZCOLS)
    df = spark.createDataFrame(rows, f"store string, user_id bigint, cluster int, {cols}")
    ch, db, w = _numpy_scores(x, labels)
    assert segments.calinski_harabasz(df).collect()[0]["score"] == pytest.approx(ch)
    assert segments.davies_bouldin(df).collect()[0]["score"] == pytest.approx(db)
    assert segments.wcss(df).collect()[0]["wcss"] == pytest.approx(w)


def test_kmeans_labels_are_nearest_member_mean(spark):
    rng = np.random.default_rng(7)
    x = np.vstack([rng.normal(loc=c, size=(25, 6)) for c in (-4, 0, 4, 8)])
    rows = [("s", i, *map(float, x[i])) for i in range(len(x))]
    cols = ", ".join(f"{z} double" for z in segments.ZCOLS)
    df = spark.createDataFrame(rows, f"store string, user_id bigint, {cols}")
    labelled, centres = segments.kmeans(df)
    got = {r["user_id"]: r["cluster"] for r in labelled.collect()}
    lab = np.array([got[i] for i in range(len(x))])
    means = np.array([x[lab == k].mean(axis=0) for k in range(4)])
    assert [list(m) for m in means] == sorted([list(m) for m in means])
    nearest = np.argmin(((x[:, None, :] - means[None, :, :]) ** 2).sum(axis=2), axis=1)
    assert (nearest == lab).all()
    assert math.isclose(float(centres["s"][0][1][0]), float(means[0][0]), rel_tol=1e-9)


def test_ledger_steps_are_idempotent(spark, small):
    from cartwheel.operators import ledger as led
    from cartwheel.schemas import LEDGER_COLUMNS
    from cartwheel.sources import tables

    users = customers.user_table(tables.order_lines(spark, small))
    flags = led.segmented_flags(users, tables.segment_assignments(spark, small))
    base = tables.ledger(spark, small)
    props = tables.proposals(spark, small)

    def rows(df):
        return sorted(df.select(*LEDGER_COLUMNS).collect())

    synced = led.sync_ledger(base, flags)
    assert rows(led.sync_ledger(synced, flags)) == rows(synced)
    recorded = led.record_proposals(synced, props)
    assert rows(led.record_proposals(recorded, props)) == rows(recorded)
    expired = led.expire_proposals(recorded, "2025-01-01")
    assert rows(led.expire_proposals(expired, "2025-01-01")) == rows(expired)
