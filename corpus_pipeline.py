"""From raw documents to packed training sequences, stage by stage.

Each stage takes the session, the documents its predecessor kept and the folder
of the other tables. ``run`` writes what a stage returns and reads it back for
the next, so a lost executor costs at most the stage at hand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwheel.llm import decontaminate, jobs, line_dedup, packing, simhash, toxicity
from cartwheel.llm.common import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, trained on the labelled ones, doesn't reject."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").filter(~jobs.held_out())
    return toxicity.drop_toxic(docs, toxicity.train_toxicity(docs, labels))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without multi-line passages that occurred before."""
    return line_dedup.drop_repeated_chunks(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return simhash.drop_near_duplicates(docs)


def drop_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    items = decontaminate.split_items(spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return decontaminate.drop_contaminated(docs, items)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each remaining document goes in the training sequences."""
    return packing.pack_documents(packing.token_lengths(docs, jobs.tokenizer_path()))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in turn, over the whole ``documents`` table of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus_pipeline/{name.replace(' ', '_')}")
    return docs
