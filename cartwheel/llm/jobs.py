"""Corpus jobs: read a table folder, run one operator over whole tables.

Each job takes the session and a folder with the tables ``documents``,
``pages``, ``benchmark`` and ``labels`` as Parquet."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm import context_tiers, decontaminate, hosts, licenses, line_dedup, packing, perplexity, repeats, resampling, simhash, tokens, toxicity

#: Address rules of the crawl: longest match decides.
URL_RULES = [
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
]
#: Tokenizer file in the folder that TOKENIZER_DIR names, and the id that ends a document.
TOKENIZER, END_ID = "word_bpe_49k.json", 1


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def judge_page_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every crawled page."""
    return hosts.judge_urls(_table(spark, folder, "pages"), URL_RULES)


def find_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item."""
    items = decontaminate.split_items(_table(spark, folder, "benchmark"))
    return decontaminate.benchmark_matches(_table(spark, folder, "documents"), items)


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of every document without the long strings that occur twice."""
    rest = repeats.remove_repeats(_table(spark, folder, "documents"))
    return rest.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("text_bytes", 256).alias("kept_sha256"))


def judge_document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics and the quality verdict of every document."""
    return perplexity.judge_quality(_table(spark, folder, "documents"))


def write_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token files of all documents; returns what the files hold."""
    path = tokens.write_token_files(_table(spark, folder, "documents"), tokenizer_path(), END_ID)
    return tokens.read_token_files(spark, path)


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document goes in the packed training sequences."""
    return packing.pack_documents(packing.token_lengths(_table(spark, folder, "documents"), tokenizer_path()))


def find_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that documents name."""
    return licenses.license_notices(_table(spark, folder, "documents"))


def drop_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, without the multi-line passages that occurred before."""
    return line_dedup.drop_repeated_chunks(_table(spark, folder, "documents"))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(_table(spark, folder, "documents"))


def held_out(doc_id: str = "doc_id"):
    """A fifth of the documents, by id, whose labels no model may learn from."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def score_document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, by a model of the labels that aren't held out."""
    docs = _table(spark, folder, "documents")
    model = toxicity.train_toxicity(docs, _table(spark, folder, "labels").filter(~held_out()))
    scores = toxicity.score_toxicity(docs, model)
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def draw_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and the rank of those drawn for it."""
    drawn = resampling.resample(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank", "n_words")


def pack_context_tiers(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document goes in windows of several context sizes."""
    return context_tiers.pack_tiers(_table(spark, folder, "documents"), tokenizer_path(), END_ID)
