"""Jobs over the tables of a source folder: each takes (spark, folder) and returns its whole result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import byte_bpe, exact_dup, html_text, infilling, mixing, near_dup, suffix_dup, token_counts, topk_search, toxicity, url_filter

#: Hosts and beginnings of paths that are allowed or blocked.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def extract_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every page."""
    return html_text.page_texts(_table(spark, source_dir, "pages"))


def count_document_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it passes a context of 4,096 tokens."""
    counts = token_counts.count_tokens(_table(spark, source_dir, "documents"), _vocabulary("piece_bpe_32k.model"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 4096)


def encode_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token count of every document, with hashes of its ids and of what they decode to."""
    ranks = byte_bpe.read_ranks(_vocabulary("byte_bpe_multi_50k.tiktoken"))
    return byte_bpe.encode(_table(spark, source_dir, "documents"), ranks, decoded=True).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def mix_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of every document the mix of sources takes."""
    return mixing.mix(_table(spark, source_dir, "documents"))


def find_exact_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which document stays of each group with the same text, letter case of A-Z aside."""
    return exact_dup.exact_duplicates(_table(spark, source_dir, "documents"))


def score_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """A toxicity score for every document, learned without the labels of a third of the ids."""
    labels = _table(spark, source_dir, "labels")
    scored = toxicity.score_documents(
        _table(spark, source_dir, "documents"), labels.filter(~toxicity.held_out(F.col("doc_id"))))
    return scored.select(
        "doc_id", toxicity.held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"))


def search_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five embeddings nearest to every fiftieth one, by inner product."""
    vectors = _table(spark, source_dir, "embeddings")
    return topk_search.search(vectors, vectors.filter(F.col("vec_id") % 50 == 0))


def find_near_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word runs."""
    return near_dup.near_duplicates(_table(spark, source_dir, "documents"))


def remove_repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """What stays of every document without the bytes of passages that repeat anywhere."""
    cleaned = suffix_dup.remove_repeats(_table(spark, source_dir, "documents"))
    return cleaned.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).cast("long").alias("n_removed"),
        F.size("runs").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def judge_page_urls(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether the address of every page is allowed or blocked."""
    return url_filter.judge_urls(_table(spark, source_dir, "pages"), URL_RULES)


def arrange_for_infilling(spark: SparkSession, source_dir: str) -> DataFrame:
    """How every document is rearranged for infilling, with hashes of the output and of the text rebuilt from it."""
    made = infilling.for_infilling(_table(spark, source_dir, "documents"), restored=True)
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"), F.sha2("restored", 256).alias("restored_sha256"))
