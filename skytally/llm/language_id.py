"""Language identification that combines text likelihoods with source metadata.

    P(language | all)  ~  P(text | language) * P(declared | language) * P(language | host)

Only the first factor needs labelled data. The others are estimated from the input by summing each
row's text-only probabilities, or *votes*. The weight of a declared language therefore depends on
how often such declarations agree with the text. The host prior is a hierarchical Dirichlet estimate
over corpus, public suffix, domain and host. Each level is smoothed with its parent's prior and
excludes the child level's rows, so a new host inherits from its domain and no row contributes to
its own prior.

The text likelihood dominates for long texts; the other factors resolve short or ambiguous ones.
"""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    coalesce,
    col,
    exp,
    get,
    greatest,
    lit,
    log,
    lower,
    nullif,
    regexp_extract,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from skytally.llm.language_model import LanguageModel, language_code, log_likelihoods
from skytally.llm.rows import materialize_compact, text_or_empty, without
from skytally.llm.urls import extract_domain, extract_public_suffix
from skytally.runtime.broadcast import broadcast_if_small
from skytally.runtime.scratch import keeps_only_result, materialize

UNDETERMINED = "und"

_PRIOR_LEVELS = ("corpus", "suffix", "domain", "host")


@dataclass(frozen=True)
class FusionConfig:
    """Settings for combining language evidence and accepting predictions.

    ``prior_weight``: weight of each level's inherited prior, as a pseudo-count of rows.
    ``declared_trust``: prior probability that a declared language is correct.
    ``min_confidence``: minimum posterior probability for a row to be accepted.
    ``wanted``: languages to accept; defaults to all languages in the model.
    """

    prior_weight: float = 5.0
    declared_trust: float = 0.8
    min_confidence: float = 0.5
    wanted: Collection[str] | None = None


def extract_declared_language(html: Column) -> Column:
    """Extract the root element's ``lang``, falling back to a Content-Language ``meta`` element."""
    value_pattern = r"""\s*=\s*["']?\s*([\w-]+)"""
    root_pattern = rf"(?i)<html\b[^<>]*?[\s:]lang{value_pattern}"
    meta_pattern = (
        rf"(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent{value_pattern}"
    )
    return coalesce(
        *[
            nullif(regexp_extract(html, p, 1), lit(""))
            for p in (root_pattern, meta_pattern)
        ]
    )


@keeps_only_result
def identify_languages(
    rows: DataFrame,
    model: LanguageModel,
    key: Column,
    declared: Column,
    host: Column,
    fusion: FusionConfig = FusionConfig(),
) -> DataFrame:
    """Return ``key``, language, confidence, text_language and accepted for each row.

    ``text_language`` is the text-only prediction. Text that is null, has no letters or uses an
    unknown script is labelled ``und`` with confidence 0 and rejected. Null declarations are
    ignored, and rows without a host use the corpus prior. Ties are broken alphabetically. Duplicate
    rows each get a result and contribute a vote; other columns are ignored.
    """
    if not model.languages:
        null_columns = [lit(None)] * 3
        return _select_predictions(rows.select(key.alias("key")), *null_columns, fusion)
    evidence = materialize(
        rows.select(
            key.alias("key"),
            language_code(declared).alias("declared"),
            lower(host).alias("host"),
            log_likelihoods(rows.sparkSession, text_or_empty(), model).alias(
                "log_text"
            ),
        )
    )
    evidence = _with_softmax(evidence, "log_text", "votes")
    totals = evidence.agg(_sum_votes(len(model.languages))).first()[0]
    host_priors = broadcast_if_small(_estimate_host_priors(evidence, totals, fusion))
    declarations = broadcast_if_small(
        _estimate_declaration_likelihoods(evidence, totals, model, fusion)
    )

    log_posterior = array(*[_log_posterior(i, totals) for i in range(len(totals))])
    fused = evidence.join(host_priors, "host", "left").join(
        declarations, "declared", "left"
    )
    fused = _with_softmax(
        fused.withColumn("scores", log_posterior), "scores", "posterior"
    )

    def argmax_language(scores_col: str) -> Column:
        position = array_position(scores_col, array_max(scores_col)).cast("int")
        return get(lit(model.languages), position - 1)

    return _select_predictions(
        fused,
        argmax_language("posterior"),
        array_max("posterior"),
        argmax_language("log_text"),
        fusion,
    )


def drop_rejected(
    rows: DataFrame,
    model: LanguageModel,
    declared: Column,
    host: Column,
    fusion: FusionConfig = FusionConfig(),
) -> DataFrame:
    """Keep the rows accepted by ``identify_languages``, preserving all columns."""
    key = struct(
        xxhash64(text_or_empty()).alias("text"),
        declared.alias("declared"),
        host.alias("host"),
    )
    predictions = identify_languages(rows, model, key, declared, host, fusion)
    rejected_keys = predictions.filter("NOT accepted").select("key").distinct()
    return without(rows, key, materialize_compact(rejected_keys))


def _select_predictions(
    rows: DataFrame,
    language: Column,
    confidence: Column,
    text_language: Column,
    fusion: FusionConfig,
) -> DataFrame:
    is_allowed = (
        language.isNotNull() if fusion.wanted is None else language.isin(*fusion.wanted)
    )
    return rows.select(
        "key",
        coalesce(language, lit(UNDETERMINED)).alias("language"),
        coalesce(confidence, lit(0.0)).alias("confidence"),
        coalesce(text_language, lit(UNDETERMINED)).alias("text_language"),
        (is_allowed & (confidence >= fusion.min_confidence))
        .eqNullSafe(True)
        .alias("accepted"),
    )


def _with_softmax(rows: DataFrame, scores_col: str, output_col: str) -> DataFrame:
    return (
        rows.withColumn("top", array_max(scores_col))
        .withColumn(
            output_col, transform(scores_col, lambda score: exp(score - col("top")))
        )
        .withColumn(output_col, _normalise(col(output_col)))
    )


def _normalise(weights: Column, scale: float = 1) -> Column:
    def rescale(total: Column) -> Column:
        return transform(weights, lambda weight: weight / total * scale)

    return aggregate(weights, lit(0.0), lambda acc, x: acc + x, rescale)


def _sum_votes(n_languages: int) -> Column:
    sums = [coalesce(F.sum(col("votes")[i]), lit(0.0)) for i in range(n_languages)]
    return array(*sums).alias("votes")


def _estimate_host_priors(
    evidence: DataFrame, totals: list[float], fusion: FusionConfig
) -> DataFrame:
    """Return each host's vote totals and the pseudo-counts ``inherited`` from its parent levels."""
    votes = _sum_votes(len(totals))
    host = col("host")
    hosts = evidence.filter(host.isNotNull()).groupBy("host").agg(votes)
    parent_columns = {
        "suffix": extract_public_suffix(host),
        "domain": extract_domain(host),
    }
    hosts = materialize_compact(hosts.withColumns(parent_columns))
    hierarchy = hosts.withColumnRenamed("votes", "host_votes")
    for level in ("domain", "suffix"):
        level_votes = materialize_compact(
            hosts.groupBy(level).agg(votes).toDF(level, f"{level}_votes")
        )
        hierarchy = hierarchy.join(broadcast_if_small(level_votes), level, "left")
    hierarchy = hierarchy.withColumns(
        {
            "suffix_votes": coalesce("suffix_votes", "domain_votes"),
            "corpus_votes": lit(totals),
            "inherited": lit([1.0] * len(totals)),
        }
    )
    for level, child_level in zip(_PRIOR_LEVELS, _PRIOR_LEVELS[1:]):
        sibling_votes = zip_with(
            f"{level}_votes", f"{child_level}_votes", _clamped_difference
        )
        smoothed = zip_with(sibling_votes, "inherited", lambda a, b: a + b)
        hierarchy = hierarchy.withColumn(
            "inherited", _normalise(smoothed, fusion.prior_weight)
        )
    return materialize_compact(hierarchy.select("host", "host_votes", "inherited"))


def _estimate_declaration_likelihoods(
    evidence: DataFrame, totals: list[float], model: LanguageModel, fusion: FusionConfig
) -> DataFrame:
    """Estimate P(declared | language) for each declared code and model language."""
    mismatch_prob = (1 - fusion.declared_trust) / len(totals)
    priors = [
        when(col("declared") == code, fusion.declared_trust).otherwise(mismatch_prob)
        for code in model.languages
    ]
    declared_votes = (
        evidence.dropna(subset="declared")
        .groupBy("declared")
        .agg(_sum_votes(len(totals)))
    )
    likelihoods = [
        (col("votes")[i] + fusion.prior_weight * priors[i])
        / (total + fusion.prior_weight)
        for i, total in enumerate(totals)
    ]
    return materialize_compact(
        declared_votes.select("declared", array(*likelihoods).alias("declared_chance"))
    )


def _log_posterior(lang_index: int, totals: list[float]) -> Column:
    row_vote = col("votes")[lang_index]
    host_prior = (
        _clamped_difference(col("host_votes")[lang_index], row_vote)
        + col("inherited")[lang_index]
    )
    prior = coalesce(
        host_prior, _clamped_difference(lit(totals[lang_index]), row_vote) + 1
    )
    return col("log_text")[lang_index] + log(
        prior * coalesce(col("declared_chance")[lang_index], lit(1.0))
    )


def _clamped_difference(whole: Column, part: Column) -> Column:
    return greatest(whole - part, lit(0.0))
