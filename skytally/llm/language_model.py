"""Per-language text likelihoods using naive Bayes over hashed byte n-grams."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    col,
    get,
    lit,
    lower,
    pmod,
    regexp_extract,
    when,
    xxhash64,
)

from skytally.llm.batches import (
    limit_arrow_batch_size,
    nested,
    lengths_to_offsets,
    share,
    iter_text_slices,
    text_udf,
)
from skytally.llm.rows import text_or_empty

_NGRAM_ORDERS = (1, 3, 4)
_BUCKET_BITS = 16
_SMOOTHING = 0.01
_SPACE = ord(" ")
_WEIGHT_INDEX_COLUMNS = ("order", "language", "bucket")

# Map ASCII digits, punctuation and control characters to spaces: they carry no language signal.
_LETTERS_ONLY = bytes(
    byte if byte > 127 or chr(byte).isalpha() else _SPACE for byte in range(256)
)


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes model for language identification.

    ``weights[order, language, bucket]`` is a log probability. Weights take under 1 MB per language.
    """

    languages: list[str]
    weights: np.ndarray
    known_bytes: np.ndarray


def language_code(tag: Column) -> Column:
    """Extract the lowercase primary subtag (``PT-br`` -> ``pt``), or null if missing or ``und``."""
    code = lower(regexp_extract(tag, r"^\s*([A-Za-z]{2,8})(?:[-_,;\s]|$)", 1))
    return when(~code.isin("", "und"), code)


def fit_language_model(
    labelled_df: DataFrame, docs_per_language: int = 2000
) -> LanguageModel:
    """Fit a model on (text, lang) rows, sampling about ``docs_per_language`` rows per language.

    Sampling is based on a row hash, so it is independent of partitioning. Every label is included,
    however rare, and model size grows with the number of labels. Unlabelled rows are ignored; if
    no row has a label, the model has no languages.
    """
    limit_arrow_batch_size(labelled_df.sparkSession)
    hash_columns = [name for name in ("doc_id", "text") if name in labelled_df.columns]
    training_df = labelled_df.select(
        language_code(col("lang")).alias("code"),
        text_or_empty().alias("text"),
        xxhash64(*hash_columns).alias("lottery"),
    ).filter("code IS NOT NULL")
    doc_counts = dict(training_df.groupBy("code").count().collect())
    languages = sorted(doc_counts)
    counts = np.zeros((len(_NGRAM_ORDERS), len(languages), 1 << _BUCKET_BITS))
    if languages:
        language_index = array_position(lit(languages), col("code")).cast("int") - 1
        n_docs = get(lit([doc_counts[code] for code in languages]), language_index)
        sample_df = training_df.filter(
            pmod("lottery", n_docs) < docs_per_language
        ).select(language_index, "text")
        partial_counts_df = sample_df.mapInArrow(
            _count_ngrams, "order int, language int, bucket int, n long"
        )
        *index_columns, totals = (
            partial_counts_df.groupBy(*_WEIGHT_INDEX_COLUMNS).sum("n").toArrow().columns
        )
        counts[tuple(column.to_numpy() for column in index_columns)] = totals.to_numpy()

    # Smooth so that unseen n-grams are equally likely in every language, regardless of sample size.
    weights = np.empty(counts.shape, np.float32)
    for row in np.ndindex(counts.shape[:2]):
        frequencies = counts[row] / max(counts[row].sum(), 1)
        weights[row] = np.log(
            (1 - _SMOOTHING) * frequencies + _SMOOTHING / len(frequencies)
        )
    known_bytes = counts[0].any(axis=0)[
        _hash_to_bucket(np.arange(256, dtype=np.uint32))
    ]
    return LanguageModel(languages, weights, known_bytes)


def log_likelihoods(spark: SparkSession, text: Column, model: LanguageModel) -> Column:
    """Return one log-likelihood per model language, or null if the text matches none of them.

    The result is null if the text has no letters, or if at least half of its letter bytes were
    unseen in training (e.g. another script). Each byte contributes to several n-grams, so the sums
    are divided by the number of n-grams per byte.
    """
    broadcast_model = share(spark, model)

    @text_udf("array<double>")
    def log_likelihoods_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_slices(batches):
            yield _log_likelihoods(texts, broadcast_model.value)

    return log_likelihoods_udf(text)


def _log_likelihoods(texts: pa.Array, model: LanguageModel) -> pa.Array:
    content, starts = _normalise_texts(texts)
    sums = np.zeros((len(texts), len(model.languages)))
    for weights, (buckets, offsets) in zip(
        model.weights, _iter_ngram_buckets(content, starts)
    ):
        has_ngrams = np.diff(offsets) > 0
        ngram_starts = offsets[:-1][has_ngrams]
        for language, row in enumerate(weights):
            sums[has_ngrams, language] += np.add.reduceat(
                row.take(buckets), ngram_starts, dtype=float
            )

    is_letter = content != _SPACE
    n_letters = np.add.reduceat(is_letter, starts, dtype=np.int64)
    n_known = np.add.reduceat(
        is_letter & model.known_bytes[content], starts, dtype=np.int64
    )
    scores = nested(
        sums.ravel() / sum(_NGRAM_ORDERS), np.arange(len(texts) + 1) * sums.shape[1]
    )
    return pc.if_else(2 * n_known > n_letters, scores, None)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        languages, all_texts = batch.columns
        for language in languages.unique().to_pylist():
            counts = np.zeros((len(_NGRAM_ORDERS), 1 << _BUCKET_BITS), np.int64)
            for texts in iter_text_slices(
                [all_texts.filter(pc.equal(languages, language))]
            ):
                for row, (buckets, _) in zip(
                    counts, _iter_ngram_buckets(*_normalise_texts(texts))
                ):
                    row += np.bincount(buckets, minlength=len(row))
            orders, buckets = np.nonzero(counts)
            index_columns = np.array(
                [orders, np.full_like(orders, language), buckets], np.int32
            )
            yield pa.record_batch(
                [*index_columns, counts[orders, buckets]], [*_WEIGHT_INDEX_COLUMNS, "n"]
            )


def _normalise_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase and concatenate texts, padding them with spaces so no n-gram spans two texts."""
    padding = b" " * (max(_NGRAM_ORDERS) - 1)
    padded = [
        padding + text + padding
        for text in pc.utf8_lower(texts).cast(pa.binary()).to_pylist()
    ]
    content = np.frombuffer(b"".join(padded).translate(_LETTERS_ONLY), np.uint8)
    return content, lengths_to_offsets([len(text) for text in padded])[:-1]


def _iter_ngram_buckets(
    content: np.ndarray, starts: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield hash buckets and per-text offsets for each n-gram order, skipping all-space n-grams."""
    packed = content.astype(np.uint32)
    for order in range(1, max(_NGRAM_ORDERS) + 1):
        if order > 1:
            packed = packed[:-1] << 8 | content[order - 1 :]
        if order in _NGRAM_ORDERS:
            positions = np.flatnonzero(packed != int.from_bytes(b" " * order, "big"))
            yield _hash_to_bucket(packed[positions]), np.append(
                np.searchsorted(positions, starts), len(positions)
            )


def _hash_to_bucket(packed: np.ndarray) -> np.ndarray:
    """Map packed n-grams to buckets using Fibonacci hashing."""
    return (packed * np.uint32(0x9E3779B1) >> 32 - _BUCKET_BITS).astype(np.intp)
