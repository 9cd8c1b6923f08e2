"""Windows of several context sizes: nothing lost, hardly any padding, whole documents where possible."""

import os
import random
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from cartwheel.llm import context_tiers
from cartwheel.llm.jobs import tokenizer_path

WINDOWS = context_tiers.WINDOWS


def check_places(lengths, places, sizes):
    parts = {}
    for piece, start, length, _, _ in places:
        parts.setdefault(piece, []).append((start, length))
    for piece, size in enumerate(lengths):
        at = 0
        for start, length in sorted(parts.pop(piece)):
            assert start == at and length > 0
            at += length
        assert at == size
    assert not parts
    ends = [0] * len(sizes)
    for _, _, length, window, offset in places:
        assert ends[window] == offset
        ends[window] += length
    return ends


@pytest.mark.parametrize("seed", range(4))
def test_windows_are_full_and_few_pieces_are_cut(seed):
    rng = random.Random(seed)
    lengths = [min(2048, int(rng.lognormvariate(5.5, 1.2)) + 1) for _ in range(3000)]
    places, sizes = context_tiers.fill_windows(lengths)
    ends = check_places(lengths, places, sizes)
    assert [e for e, s in zip(ends, sizes) if e != s] == [e for e, s in zip(ends[-1:], sizes[-1:]) if e != s]
    assert len(places) - len(lengths) < 0.04 * len(lengths)
    assert set(sizes) <= set(WINDOWS)


@pytest.mark.parametrize("lengths", [[], [1], [2048, 2048], [255], [1500] * 5, [3] * 1000, [2047, 1], [1025, 1025, 2048]])
def test_few_pieces(lengths):
    places, sizes = context_tiers.fill_windows(lengths)
    ends = check_places(lengths, places, sizes)
    assert sum(e != s for e, s in zip(ends, sizes)) <= 1


def test_step_groups_are_balanced():
    rng = random.Random(1)
    sizes = rng.choices(WINDOWS, k=5000)
    steps = context_tiers.step_groups(sizes)
    tokens = np.bincount(steps, weights=sizes)
    assert len(tokens) > 10 and tokens.max() - tokens.min() <= 2048
    longest = np.bincount(steps, weights=np.array(sizes) == 2048)
    assert longest.max() - longest.min() <= 1


def test_pieces_hold_the_documents_ids(spark):
    rng = random.Random(2)
    texts = [" ".join(f"Word{rng.randrange(900)}" for _ in range(rng.choice([1, 40, 300, 3000]))) for _ in range(60)]
    texts += [None, "", texts[0], texts[0], "é" * 3000]
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in enumerate(texts)], "doc_id long, text string, length long, pool long")
    model = Tokenizer.from_file(tokenizer_path())
    ids = [np.array([*model.encode(t or "", add_special_tokens=False).ids, 1], "<u4") for t in texts]
    got = context_tiers.pack_tiers(docs.repartition(3), tokenizer_path(), 1).collect()
    covered = Counter()
    for r in got:
        data = ids[r["doc_id"]]
        assert r["doc_tokens"] == len(data)
        assert r["ids_crc32"] == crc32(data[r["start"] : r["start"] + r["length"]].tobytes())
        covered.update((r["doc_id"], k) for k in range(r["start"], r["start"] + r["length"]))
    assert covered == Counter((i, k) for i, data in enumerate(ids) for k in range(len(data)))
    used = Counter()
    for r in sorted(got, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == used[r["sequence_id"]]
        used[r["sequence_id"]] += r["length"]
    sizes = {r["sequence_id"]: r["window"] for r in got}
    assert sum(used[s] != sizes[s] for s in sizes) <= 1


def test_empty_tables_and_missing_ids(spark):
    docs = spark.createDataFrame([(None, None), (None, "a"), (7, "a"), (7, "a")], "doc_id long, text string")
    assert context_tiers.pack_tiers(docs.limit(0), tokenizer_path(), 1).count() == 0
    got = context_tiers.pack_tiers(docs, tokenizer_path(), 1).collect()
    assert sorted((r["doc_id"] or 0, r["length"]) for r in got) == [(0, 1), (0, 2), (7, 2), (7, 2)]
