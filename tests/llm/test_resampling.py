"""Importance resampling against a brute-force version, on texts made up for the tests."""

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import pytest

from cartwheel.llm import resampling

SCHEMA = "doc_id long, text string, n_words string, rank string"


def runs(text):
    found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return found, [" ".join(found[i : i + n]) for n in (1, 2, 3) for i in range(len(found) - n + 1)]


def expected(docs, target, percent=5, seed=42):
    def count(texts):
        return Counter(crc32(r.encode()) % 10000 for t in texts for r in runs(t)[1])

    s, t = count(text for _, text in docs), count(target)
    all_s, all_t = sum(s.values()) + 10000, sum(t.values()) + 10000
    rows = []
    for doc_id, text in docs:
        found, features = runs(text)
        buckets = [crc32(r.encode()) % 10000 for r in features]
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * all_s / ((s[b] + 1) * all_t))) for b in buckets)
        h = int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append([doc_id, len(found), len(features), weight, score, None])
    able = sorted((r for r in rows if r[1] >= 20), key=lambda r: (-r[4], r[0]))
    for rank, row in enumerate(able[: percent * len(able) // 100], 1):
        row[5] = rank
    return sorted(map(tuple, rows))


@pytest.fixture(scope="module")
def docs():
    rng = random.Random(3)
    vocabulary = ["Äpfel", "Zwei", "x1", "the", "of", "a-b", "don't", "ÉTÉ", " ", "7"] + [f"w{i}" for i in range(200)]
    texts = [" ".join(rng.choices(vocabulary, k=rng.choice([0, 5, 19, 20, 60, 200]))) for _ in range(300)]
    texts += [None, "", "  ,. ", "One", "one two", texts[3], texts[3], "word " * 5000]
    return list(enumerate(texts))


def table(spark, docs):
    return spark.createDataFrame([(i, t, "other", None) for i, t in docs], SCHEMA).repartition(3)


def rows_of(df):
    return sorted(tuple(r) for r in df.select("doc_id", "n_words", "n_features", "weight", "score", "rank").collect())


@pytest.mark.parametrize("percent", [5, 50, 100])
def test_draw_matches_brute_force(spark, docs, percent):
    target = ["the w1 w2 w3 of the ÉTÉ", None, "w5 w6, w7"]
    got = resampling.resample(table(spark, docs), spark.createDataFrame([(t,) for t in target], "text string"), percent)
    assert rows_of(got) == expected(docs, target, percent)


def test_texts_in_parts_give_the_same_runs(monkeypatch):
    text = "aa b, CC d-e f g1 ééé h " * 3
    whole = Counter(b for _, found in resampling.text_buckets(text.encode()) for b in found.tolist())
    for size in (1, 2, 7):
        monkeypatch.setattr(resampling, "PART_BYTES", size)
        parts = list(resampling.text_buckets(text.encode()))
        assert len(parts) > 3
        assert Counter(b for _, found in parts for b in found.tolist()) == whole
    assert whole == Counter(crc32(r.encode()) % 10000 for r in runs(text)[1])


def test_a_missed_bracket_widens(spark):
    scores = spark.range(50_000).selectExpr("(id * 7919) % 50000 div 3 AS score")
    ordered = sorted(((i * 7919) % 50_000 // 3 for i in range(50_000)), reverse=True)
    for wanted in (1, 2, 2500, 49_999, 50_000):
        assert resampling.lowest_drawn(scores, wanted, 50_000) == ordered[wanted - 1]
    # A wrong number of rows puts the first bracket in the wrong place.
    assert resampling.lowest_drawn(scores, 2500, 5000) == ordered[2499]


def test_empty_tables_and_repeated_ids(spark, docs):
    nothing = table(spark, []).limit(0)
    assert resampling.resample(nothing, nothing).count() == 0
    same = [(1, "w " * 30)] * 40 + [(None, "v " * 30)]
    got = resampling.resample(table(spark, same), nothing, percent=10).collect()
    assert len(got) == 41 and sorted(r["rank"] for r in got if r["rank"]) == [1, 2, 3, 4]
