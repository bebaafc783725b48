"""Queries that run the text operators on a dataset's documents, pages and benchmark tables."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, lit

from skytally.llm import bpe, decontamination, exact_dedup, line_dedup, near_dedup
from skytally.llm.language_id import extract_declared_language, identify_languages
from skytally.llm.language_model import fit_language_model
from skytally.llm.lm_scoring import score_texts
from skytally.llm.minhash import MinHashConfig
from skytally.llm.site_templates import extract_main_text
from skytally.llm.suffix_tree import grow_suffix_tree
from skytally.llm.token_counts import count_tokens
from skytally.llm.urls import extract_host

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def default_tokenizer(tokenizer_dir: str | None = None) -> bpe.Tokenizer:
    """Load the multilingual tokenizer from ``tokenizer_dir``, defaulting to $TOKENIZER_DIR."""
    return bpe.Tokenizer.from_file(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token IDs and decoded text."""
    encoded = bpe.round_trip(
        read_table(spark, data_dir, "documents"), default_tokenizer()
    )
    return encoded.select("doc_id", "round_trip.*").selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(array_join(cast(token_ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item, verbatim or with altered values."""
    docs, benchmark = [
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    ]
    return decontamination.contamination_report(docs, benchmark)


def tokens_per_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each document's tokens are distributed across its lines."""
    return count_tokens(read_table(spark, data_dir, "documents"), default_tokenizer())


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that are identical apart from whitespace, and identify the one to keep."""
    return exact_dedup.exact_duplicates(read_table(spark, data_dir, "documents"))


def lines_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove runs of lines that occurred earlier in the corpus from each document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return line_dedup.drop_repeated_lines(docs)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing the site template."""
    pages = extract_main_text(read_table(spark, data_dir, "pages"))
    n_chars = length("text").cast("long").alias("n_chars")
    return pages.select(
        "page_id", "url", "text", n_chars, "template_chars", "furniture_chars"
    )


def suffix_tree_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under a suffix tree model trained on 6/7 of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    held_out = (crc32(col("doc_id").cast("string")) % 7).eqNullSafe(2)
    tree = grow_suffix_tree(docs.filter(~held_out))
    return score_texts(docs, tree).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(tree.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "mean_context",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using three-word shingles and an 85% similarity threshold."""
    docs = read_table(spark, data_dir, "documents")
    return near_dedup.near_duplicates(docs, MinHashConfig(shingle_words=3, percent=85))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language from its text, declared ``lang`` and source (as host)."""
    docs = read_table(spark, data_dir, "documents")
    metadata_cols = [col(name) for name in ("doc_id", "lang", "source")]
    model = fit_language_model(docs)
    return identify_languages(docs, model, *metadata_cols).withColumnRenamed(
        "key", "doc_id"
    )


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each page's language from its main text, HTML-declared language and URL host."""
    model = fit_language_model(read_table(spark, data_dir, "documents"))
    pages = extract_main_text(read_table(spark, data_dir, "pages"))
    metadata_cols = (
        col("page_id"),
        extract_declared_language(col("html")),
        extract_host(col("url")),
    )
    return identify_languages(pages, model, *metadata_cols).withColumnRenamed(
        "key", "page_id"
    )
