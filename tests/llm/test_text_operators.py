"""Corpus operators against brute-force versions, on small texts made up for the tests."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from cartwheel.llm import decontaminate, hosts, licenses, line_dedup, packing, perplexity, repeats, simhash, toxicity
from cartwheel.llm.components import connected_components

SCHEMA = "doc_id long, text string, lang string, key string"


def words(rng, n, size=400):
    return " ".join(f"w{rng.randrange(size)}x" for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Texts with copies, near-copies, shared passages, nulls and empty ones."""
    rng = random.Random(5)
    shared = words(rng, 120)
    base = [words(rng, rng.choice([3, 80, 300])) for _ in range(40)]
    base += [base[1], base[2], base[2].replace("w7", "v7", 1), shared, words(rng, 50) + " " + shared + " " + words(rng, 90), shared + "é"]
    return [*base, "a" * 950, "ab" * 600, None, "", " \n ", "one two"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "en" if i % 3 else None, "x") for i, t in enumerate(texts)], SCHEMA).repartition(4)


def test_repeats_match_brute_force(docs, texts):
    size = repeats.LENGTH
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + size] for d in data for i in range(len(d) - size + 1))
    got = {r["doc_id"]: r for r in repeats.remove_repeats(docs).collect()}
    for i, d in enumerate(data):
        gone = {k for s in range(len(d) - size + 1) if seen[d[s : s + size]] > 1 for k in range(s, s + size)}
        spans = sum(k - 1 not in gone for k in gone)
        want = (len(d), len(gone), spans, bytes(b for k, b in enumerate(d) if k not in gone))
        assert (got[i]["n_bytes"], got[i]["n_removed"], got[i]["n_spans"], bytes(got[i]["text_bytes"])) == want


def test_crowded_cores_give_the_same_result(docs, monkeypatch):
    want = {tuple(r) for r in repeats.remove_repeats(docs).collect()}
    monkeypatch.setattr(repeats, "CROWD", 1)
    assert {tuple(r) for r in repeats.remove_repeats(docs).collect()} == want


def _fingerprint(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    found = [w for w in re.split(r"[\x20\x09-\x0D]+", text) if w]
    runs = [" ".join(found[i : i + 3]) for i in range(max(1, len(found) - 2))] if found else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("crowd", [64, 1])
def test_near_duplicates_match_brute_force(docs, texts, monkeypatch, crowd):
    monkeypatch.setattr(simhash, "CROWD", crowd)
    prints = [_fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 2) for p in prints]
    got = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in simhash.near_duplicates(docs).collect()}
    assert got == {i: (f"{p:016x}", g) for i, (p, g) in enumerate(zip(prints, group))}
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == set(group)


def test_thresholds_cover_the_distance():
    chosen = simhash.share_thresholds([[5.0, 1.0], [9.0, 99.0], [4.0, 50.0]], 2)
    assert chosen == [1, -1, 0] and sum(t + 1 for t in chosen) == 3


def test_components_of_chain_star_and_loop(spark):
    links = [(i, i + 1) for i in range(10, 40)] + [(50, k) for k in range(51, 90)] + [(95, 95), (None, 3)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{k: 10 for k in range(10, 41)}, **{k: 50 for k in range(50, 90)}}


def test_quality_statistics_and_verdict(spark, docs, texts):
    got = {r["doc_id"]: r for r in perplexity.judge_quality(docs).collect()}
    for i, text in enumerate(texts):
        found = [w for w in re.split(r"[\x20\x09-\x0D]+", text or "") if w]
        runs = list(zip(found, found[1:], found[2:]))
        again = {k + j for k, r in enumerate(runs) if runs.count(r) > 1 for j in range(3)}
        row = got[i]
        assert (row["n_words"], row["word_chars"], row["n_repeat_words"]) == (len(found), sum(map(len, found)), len(again))
        assert row["base_failed"] == (len(found) < 50 or 2 * len(again) > len(found))
        assert not (row["base_failed"] and row["kept"])


def test_perplexity_rejects_noise(spark):
    """Noise is random letters, made up for the test."""
    rng = random.Random(3)
    rows = [(i, words(rng, 200), "en", "") for i in range(60)]
    rows.append((99, " ".join("".join(rng.choice("qzjxkvbp#@") for _ in range(7)) for _ in range(200)), "en", ""))
    kept = {r["doc_id"]: r["kept"] for r in perplexity.judge_quality(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert not kept.pop(99) and all(kept.values())


def test_bands_reject_junk_and_spare_sound_texts(spark, medium):
    labels = spark.read.parquet(f"{medium}/labels.parquet").select("doc_id", "quality")
    judged = perplexity.judge_quality(spark.read.parquet(f"{medium}/documents.parquet")).filter("NOT base_failed AND NOT kept")
    rejected = Counter(r["quality"] for r in judged.join(labels, "doc_id").collect())
    assert rejected[0] >= 12 and rejected[1] <= 3


def _kneser_ney(texts):
    """P(last byte | the bytes before) by modified Kneser-Ney smoothing, for any 5-gram."""
    levels = {5: Counter(t[i : i + 5] for t in texts for i in range(len(t) - 4))}
    for order in (4, 3, 2, 1):
        levels[order] = Counter(gram[1:] for gram in levels[order + 1])
    discounts = {}
    for order, counts in levels.items():
        n = Counter(counts.values())
        base = n[1] / (n[1] + 2 * n[2]) if n[1] and n[2] else 0.5
        steps = [k - (k + 1) * base * n[k + 1] / n[k] if n[k] and n[k + 1] else 0.5 for k in (1, 2, 3)]
        discounts[order] = [0, *(min(max(d, 0), most) for d, most in zip(steps, (0.95, 1.9, 2.9)))]

    def chance(gram):
        if not gram:
            return 1 / 256
        counts, cut = levels[len(gram)], discounts[len(gram)]
        after = [counts[gram[:-1] + bytes([b])] for b in range(256)]
        if not sum(after):
            return chance(gram[1:])
        left = sum(cut[min(n, 3)] for n in after)
        return (counts[gram] - cut[min(counts[gram], 3)] + left * chance(gram[1:])) / sum(after)

    return levels[5], chance


@pytest.mark.parametrize("common", [perplexity.COMMON, 0.002, 1.0])
def test_perplexity_matches_brute_force(spark, monkeypatch, common):
    """The same figures whether tasks hold all n-grams, some or none."""
    monkeypatch.setattr(perplexity, "COMMON", common)
    rng = random.Random(11)
    texts = [words(rng, n, 30) for n in (60, 90, 4)] + ["The cat sat on the mat", "café, naïve", "abc", "", None]
    texts.append(texts[0])
    table = spark.createDataFrame([(i // 2, t, "en", "") for i, t in enumerate(texts)], SCHEMA)
    plain = [(t or "").encode().lower() for t in texts]
    counts, chance = _kneser_ney(plain)
    assert sum(chance(b"w1x " + bytes([b])) for b in range(256)) == pytest.approx(1)
    model = {int(r["gram"]).to_bytes(5, "little"): (r["n"], r["log_p"]) for r in perplexity.gram_probabilities(perplexity.count_grams(table)).collect()}
    assert {g: n for g, (n, _) in model.items()} == counts
    assert all(log_p == pytest.approx(np.log(chance(g))) for g, (_, log_p) in model.items())
    want = [np.exp(-np.mean([np.log(chance(t[i : i + 5])) for i in range(len(t) - 4)] or [0])) for t in plain]
    got = [r["perplexity"] for r in perplexity.judge_quality(table).collect()]
    assert sorted(got) == pytest.approx(sorted(want), rel=1e-5)


def test_benchmark_items_are_found_whole_only(spark):
    rng = random.Random(8)
    items = [(k, f"{words(rng, 30, 9000)}. {words(rng, 12, 9000)}.") for k in range(40)] + [(77, None), (78, "")]
    docs = [(k, f"{words(rng, 150)} {items[k][1]} {words(rng, 400)}" if k < 20 else words(rng, 300), "en", "") for k in range(30)]
    docs += [(50, items[3][1][: len(items[3][1]) // 2], "en", ""), (51, None, None, None)]
    table, tests = spark.createDataFrame(docs, SCHEMA), decontaminate.split_items(spark.createDataFrame(items, "item_id long, text string"))
    assert {(r["doc_id"], r["item_id"]) for r in decontaminate.benchmark_matches(table, tests).collect()} == {(k, k) for k in range(20)}
    assert {r["doc_id"] for r in decontaminate.drop_contaminated(table, tests).collect()} == {*range(20, 30), 50, 51}
    assert decontaminate.benchmark_matches(table, tests.limit(0)).count() == 0


def test_line_chunks_and_removal(spark):
    rng = random.Random(4)
    lines = [words(rng, 8) for _ in range(40)]
    texts = ["\n".join([*[words(rng, 5) for _ in range(k)], *lines, words(rng, 5)]) for k in range(4)] + ["\n".join(lines), None, "", "one line", "one line"]
    table = spark.createDataFrame([(i, t, "en", "") for i, t in enumerate(texts)], SCHEMA)
    chunks = [r[0] for r in table.orderBy("doc_id").select(line_dedup.line_chunks(table["text"])).collect()]
    assert ["\n".join(c) for c in chunks] == [t or "" for t in texts]
    assert all("\n" in c for c in sum(chunks[:5], []))
    got = {r["doc_id"]: r for r in line_dedup.drop_repeated_chunks(table).collect()}
    assert got[0]["text"] == texts[0] and [got[i]["text"] for i in (5, 6, 7, 8)] == [None, "", "one line", "one line"]
    assert all(len(got[i]["text"]) < len(texts[i]) / 2 for i in (1, 2, 3))


def test_short_repeated_passages_go_whole(spark):
    """Passages of two to five lines between different lines; single repeated lines stay."""
    rng = random.Random(6)
    own = lambda n: [words(rng, 12) for _ in range(n)]
    single, passages = words(rng, 8), {n: own(n) for n in (2, 3, 4, 5)}
    passages[3][1] = ""
    passages[4] = [line + "\r" for line in passages[4]]
    texts, want = [], []
    for copy in range(6):
        text, rest = [], []
        for passage in passages.values():
            between = [*own(copy % 3 + 1), single, "", *own(1)]
            text += [*between, *passage]
            rest += between if copy else [*between, *passage]
        texts.append("\n".join([*text, *own(1)]))
        want.append("\n".join([*rest, texts[-1].rsplit("\n", 1)[1]]))
    table = spark.createDataFrame([(i, t, "en", "") for i, t in enumerate(texts)], SCHEMA)
    assert [r["text"] for r in line_dedup.drop_repeated_chunks(table).orderBy("doc_id").collect()] == want


def test_short_lines_that_recur_everywhere_stay(spark):
    """Code and letters made up for the test: brackets and greetings are no copies."""
    body = lambda i: f"int f{i}(int x) {{\n  if (x > {i}) {{\n    return x * {i};\n  }}\n}}"
    code = "\n\n".join(body(i) for i in range(6))
    letters = [f"Dear customer,\n\n{i} parcels are on their way.\n\nKind regards,\nYour shop" for i in range(4)]
    rng = random.Random(9)
    passage = "\n".join(["{", words(rng, 14), "}", "}", "}", "}", words(rng, 14), "{"])
    mixed = [f"{words(rng, 9)}\n{passage}\n{words(rng, 9)}\n  }}\n}}" for _ in range(3)]
    texts = [code, code.replace("x", "yy"), *letters, "}\n}\n}\n}", *mixed]
    table = spark.createDataFrame([(i, t, "en", "") for i, t in enumerate(texts)], SCHEMA)
    want = [*texts[:-2], *[t.replace(passage + "\n", "") for t in mixed[1:]]]
    assert [r["text"] for r in line_dedup.drop_repeated_chunks(table).orderBy("doc_id").collect()] == want


def test_licences_by_line_and_by_paragraph(spark):
    rows = [(1, f"{'word ' * 50}\nReleased under the MIT license!\nmore", "", ""), (2, "Released under no license", "", ""), (3, None, "", ""), (4, licenses.TEMPLATES[3][1], "", "")]
    got = {(r["doc_id"], r["license"], r["similarity"]) for r in licenses.license_notices(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {(1, "MIT", 1.0), (4, "MIT", 1.0)}


def test_every_token_is_packed_once(spark):
    lengths = [(1, 20_000), (2, 8192), (3, 1), (4, 0), (5, None), (5, 700), (None, 90), *[(k, 37 * k % 900 + 1) for k in range(10, 200)]]
    rows = packing.pack_documents(spark.createDataFrame(lengths, "doc_id long, length long")).toPandas()
    assert rows["length"].sum() == sum(n or 0 for _, n in lengths)
    for (_, _), one in rows.sort_values("position").groupby(["pool", "sequence"]):
        assert one["position"].tolist() == [0, *one["length"].cumsum()[:-1]]
        size = one["capacity"].iloc[0]
        assert size == min(c for c in packing.CAPACITIES if c >= one["length"].sum())


def test_toxicity_learns_misspellings():
    """Insults here are invented words."""
    rng = random.Random(1)
    texts, labels = [], []
    for i in range(400):
        bad = i % 2
        texts.append(f"{words(rng, 20)} {'grumblork' + rng.choice(['s', 'y', 'ed']) if bad else 'pleasant'} {words(rng, 10)}".encode())
        labels.append(bad)
    model = toxicity.fit_subwords(texts, np.array(labels), 0.5)
    good, bad, empty = model.scores([f"{words(rng, 30)} pleasantly".encode(), f"{words(rng, 30)} grumblorking".encode(), b""])
    assert good < 0.5 < bad and 0 <= empty <= 1


def test_url_rules_and_trust(spark):
    link = '<a href="https://{}/x">x</a>'
    rows = [(1, "http://WWW.Example.com/en/1?q", ""), (2, "https://a.example.com/en/2", ""), (3, None, None), (4, "no scheme", ""),
            (5, "http://bad.net/es/1", ""), (6, "http://links.org/a", link.format("bad.net") * 3), (7, "http://fine.org#x", link.format("links.org"))]
    rules = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block")]
    got = {r["page_id"]: tuple(r)[1:] for r in hosts.judge_urls(spark.createDataFrame(rows, "page_id long, url string, html string"), rules).collect()}
    assert got[1] == ("www.example.com", "/en/1", "www.example.com/en/", "allow")
    assert got[2] == ("a.example.com", "/en/2", "example.com/en/", "block")
    assert got[3] == got[4] == ("", "", None, "allow")
    assert got[5][2:] == ("net/es/", "block") and got[7] == ("fine.org", "", None, "allow")
    assert got[6] == ("links.org", "/a", None, "block")


def test_distrust_does_not_shrink_with_the_number_of_linking_hosts(spark):
    link = '<a href="http://bad.net/x">x</a>'
    rows = [(k, f"http://bad.net/{'es' if k else 'other'}/{k}", "") for k in range(10)]
    rows += [(10 + k, f"http://links{k}.org/", link) for k in range(10)]
    rows += [(30, "http://mixed.org/", link + '<a href="http://a.org/">a</a><a href="http://b.org/">b</a>')]
    table = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r["page_id"]: r["verdict"] for r in hosts.judge_urls(table, [("net/es/", "block")]).collect()}
    assert got.pop(30) == "allow" and set(got.values()) == {"block"}


def test_host_ranks_match_a_dense_page_rank(spark):
    rng = random.Random(12)
    names = [f"h{i}" for i in range(30)]
    links = {(rng.choice(names[:25]), rng.choice(names)): rng.randint(1, 5) for _ in range(90)}
    table = spark.createDataFrame([(a, b, n) for (a, b), n in links.items()], "source string, target string, n long")
    seeds = {h: (rng.random(), float(i % 3 == 0)) for i, h in enumerate(names[:20])}
    got = hosts.page_ranks(table, spark.createDataFrame([(h, *s) for h, s in seeds.items()], "host string, one double, two double"), tolerance=1e-10)
    step = np.zeros((30, 30))
    for (a, b), n in links.items():
        step[names.index(b), names.index(a)] = hosts.DAMPING * n / sum(m for (s, _), m in links.items() if s == a)
    start = np.array([seeds.get(h, (0.0, 0.0)) for h in names])
    want = np.linalg.solve(np.eye(30) - step, start)
    found = {r["host"]: (r["one"], r["two"]) for r in got.collect()}
    assert np.allclose([found.get(h, (0.0, 0.0)) for h in names], want, atol=1e-8)


def test_few_blocked_pages_do_not_block_a_host(spark):
    rows = [(k, f"http://big.net/{'es' if k == 0 else 'en'}/{k}", None) for k in range(10)]
    got = hosts.judge_urls(spark.createDataFrame(rows, "page_id long, url string, html string"), [("net/es/", "block")]).collect()
    assert {r["page_id"] for r in got if r["verdict"] == "block"} == {0}


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    for run in (repeats.remove_repeats, simhash.near_duplicates, perplexity.judge_quality, line_dedup.drop_repeated_chunks, licenses.license_notices):
        assert run(none).count() == 0
