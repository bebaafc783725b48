"""Preprocessing pipeline that turns raw documents into token ids for language model training.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` is the dataset directory, and processes the
full output of the previous stage. Every stage except the last preserves its input columns,
regardless of their names. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from skytally.llm import bpe
from skytally.llm.decontamination import drop_contaminated
from skytally.llm.language_id import drop_rejected
from skytally.llm.language_model import fit_language_model
from skytally.llm.line_dedup import drop_repeated_lines
from skytally.llm.near_dedup import drop_near_duplicates
from skytally.llm.queries import default_tokenizer, read_table
from skytally.llm.rows import text_or_empty, unique_column_name
from skytally.runtime.scratch import keeps_only_result, materialize


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language cannot be identified, including null and empty texts.

    Candidate languages come from the ``lang`` column. A row with a null ``lang`` or ``source`` is
    classified without that signal. Duplicate rows are either all kept or all dropped.
    """
    return drop_rejected(docs, fit_language_model(docs), col("lang"), col("source"))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove later occurrences of frequent lines and of repeated two-line or fifty-word spans.

    Documents left empty are dropped, and ``n_chars`` is recomputed for modified texts. Null and
    empty inputs pass through unchanged. Rows with the same doc_id and text get the same result.
    """
    removed_col = unique_column_name(docs, "n_lines_removed")
    is_modified = col(removed_col) > 0
    n_chars = when(is_modified, length("text")).otherwise(col("n_chars"))
    deduped = drop_repeated_lines(docs, output=removed_col).filter(
        ~is_modified | (col("text") != "")
    )
    return deduped.withColumn("n_chars", n_chars).drop(removed_col)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per group of near-duplicate texts that share 80% of their five-word shingles.

    The row with the smallest doc_id is kept, with nulls last. Texts with no words are always kept.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain an item from the benchmark table. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace text with token_ids, n_tokens and round_trip (whether the ids decode to the text).

    Null text yields no tokens. All rows are kept. Existing columns with these names are replaced.
    """
    encoded = bpe.round_trip(docs, default_tokenizer())
    return encoded.withColumns(
        {
            "token_ids": col("round_trip.token_ids"),
            "n_tokens": size("round_trip.token_ids").cast("long"),
            "round_trip": col("round_trip.decoded") == text_or_empty().cast("binary"),
        }
    ).drop("text")


STAGES = [
    ("language_id", identify_language),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("decontamination", decontaminate),
    ("bpe_encoding", tokenize),
]


@keeps_only_result
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents, materializing intermediate results to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    for _, stage in filter_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)
