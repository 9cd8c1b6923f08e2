"""The whole way from raw documents to packed sequences, with planted cases.

All texts are made up for this test; the insults are invented words."""

import random

import pytest

import corpus_pipeline
from cartwheel.llm import jobs


def _words(rng, n):
    return " ".join("".join(rng.choices("abcdefghiklmnoprstuvw", k=rng.randint(3, 9))) for _ in range(n))


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    """(folder, documents by id): 300 sound texts, toxic ones, copies, benchmark passages and a shared passage."""
    rng = random.Random(4)
    texts = {k: "\n".join(_words(rng, 25) for _ in range(5)) for k in range(300)}
    for k in range(300, 500):
        texts[k] = " ".join(f"{_words(rng, 3)} grumblork{rng.choice(['s', 'y', 'ed', 'ing'])}" for _ in range(20))
    labels = [(k, int(k >= 300)) for k in texts]
    items = [(k, f"{_words(rng, 30)}. {_words(rng, 12)}.") for k in range(5)]
    passage = "\n".join(_words(rng, 20) for _ in range(4))
    for k in range(5):
        texts[600 + k] = f"{_words(rng, 80)}\n{items[k][1]}\n{_words(rng, 80)}"
        texts[700 + k] = texts[k]
        texts[800 + k] = f"{_words(rng, 90)}\n{passage}\n{_words(rng, 90)}"
    texts |= {900: None, 901: "", 902: _words(rng, 30000)}
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = [(k, t, "en", "web", len(t or "")) for k, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, texts, passage


def test_stages_drop_what_they_should_and_nothing_else(spark, planted):
    folder, texts, passage = planted
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, left = docs.columns, set(texts)
    gone = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).cache()
        assert docs.columns == columns
        kept = {r["doc_id"]: r["text"] for r in docs.collect()}
        gone[name], left = left - set(kept), set(kept)
        if name == "line dedup":
            assert sum(passage in (t or "") for t in kept.values()) == 1
            assert all(kept[k] == texts[k] for k in range(300) if k in kept)
    assert gone["toxicity"] == set(range(300, 500))
    assert gone["line dedup"] == set()
    assert gone["benchmark decontamination"] == set(range(600, 605))
    # The line stage empties later copies. With the texts empty from the start they are one group, whose first stays.
    assert gone["near-duplicates"] == {*range(701, 705), 900, 901}
    assert left == {*range(300), 700, *range(800, 805), 902}

    packed = corpus_pipeline.run(spark, folder).toPandas()
    assert set(packed["doc_id"]) == left
    lengths = corpus_pipeline.packing.token_lengths(docs, jobs.tokenizer_path()).toPandas().set_index("doc_id")["length"]
    assert packed.groupby("doc_id")["length"].sum().to_dict() == lengths.to_dict()
    assert (packed.groupby(["pool", "sequence"])["length"].sum() <= packed.groupby(["pool", "sequence"])["capacity"].first()).all()
