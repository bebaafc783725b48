"""Tests for language identification, using two synthetic languages that share only the word "mono"."""

import pytest
from pyspark.sql.functions import col, lit

from skytally.llm import queries
from skytally.llm.language_id import (
    FusionConfig,
    extract_declared_language,
    drop_rejected,
    identify_languages,
)
from skytally.llm.language_model import fit_language_model
from tests.llm.corpus import generate_text, table, with_conflicting_columns, words
from tests.support import collect_sorted_rows

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"
AA = "bad cafe face mono " * 5
ZZ = "vux wuzy zuwy mono " * 5
EVIDENCE_COLUMNS = ("doc_id", "lang", "source")


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        table(spark, DOCUMENTS_SCHEMA, [(1, AA, "aa", None), (2, ZZ, "ZZ-x", None)])
    )


def run_language_id(docs, model, config=FusionConfig()):
    return identify_languages(docs, model, *map(col, EVIDENCE_COLUMNS), config)


def test_each_signal_resolves_ambiguous_text(spark, model):
    unambiguous_rows = [(ZZ, "zz", "big.zz")] * 40 + [(AA, "aa", "big.aa")] * 40
    unambiguous_rows += [(ZZ, "zz", "www.expat.aa"), (AA, "aa", "aa.big.zz")] * 15
    cases = [
        (("mono", "zz", None), "zz"),
        (("mono", "aa-GB", None), "aa"),
        (("mono", None, "new.zz"), "zz"),
        (("mono", None, "new.aa"), "aa"),
        (("mono", None, "new.expat.aa"), "zz"),
        (("mono", None, "aa.big.zz"), "aa"),
        ((AA, "zz", "big.zz"), "aa"),
    ]
    rows = [
        (n, *row)
        for n, row in enumerate([case for case, _ in cases] + unambiguous_rows)
    ]
    result = run_language_id(table(spark, DOCUMENTS_SCHEMA, rows), model).filter(
        "confidence > 0.6"
    )
    assert collect_sorted_rows(result, "key", "language")[: len(cases)] == [
        (n, language) for n, (_, language) in enumerate(cases)
    ]


def test_language_declared_by_all_documents_has_little_weight(spark, model):
    rows = [(n, text, "aa", None) for n, text in enumerate(["mono", *[AA, ZZ] * 100])]
    ambiguous_row = (
        run_language_id(table(spark, DOCUMENTS_SCHEMA, rows), model)
        .filter("key = 0")
        .first()
    )
    assert ambiguous_row.confidence == pytest.approx(0.5, abs=0.02)


def test_extracts_declared_language_from_html(spark):
    pages = [
        '<HTML class=a LANG="de-AT">',
        "<meta content='fr' http-equiv=Content-Language>",
    ]
    df = table(
        spark, "html string", [(html,) for html in [*pages, "<p lang=en>", None]]
    )
    actual = collect_sorted_rows(df.select(extract_declared_language(col("html"))))
    assert actual == [(None,), (None,), ("de-AT",), ("fr",)]


def test_handles_edge_case_rows(spark, model):
    texts = [AA, None, "", "12 %!", "これは別の文字です", ZZ, ZZ, AA * 20_000]
    rows = [
        (n, text, None, None) for n, text in zip([None, 1, 2, 3, 4, 5, 5, 6], texts)
    ]
    docs = with_conflicting_columns(table(spark, DOCUMENTS_SCHEMA, rows))
    predictions = run_language_id(docs, model, FusionConfig(wanted=["aa"]))
    assert collect_sorted_rows(predictions, "key", "language", "accepted") == [
        (None, "aa", True),
        *[(n, "und", False) for n in (1, 2, 3, 4)],
        *[(5, "zz", False)] * 2,
        (6, "aa", True),
    ]
    accepted_docs = drop_rejected(docs, model, col("lang"), col("source"))
    assert collect_sorted_rows(accepted_docs, "doc_id", "votes") == [
        (n, "mine") for n in (None, 5, 5, 6)
    ]
    assert run_language_id(docs.limit(0), model).isEmpty()
    assert set(
        collect_sorted_rows(run_language_id(docs, fit_language_model(docs)), "language")
    ) == {("und",)}


def test_identifies_rare_languages_in_large_label_set(spark):
    # These labels and texts are also synthetic: each language has its own random vocabulary.
    codes = words("labels", 205)
    rows = [
        (n, generate_text(code, 30), code, None)
        for n, code in enumerate(codes + codes[:200])
    ]
    docs = table(spark, DOCUMENTS_SCHEMA, rows)
    fitted_model = fit_language_model(docs)
    assert fitted_model.languages == sorted(codes)
    actual = collect_sorted_rows(
        run_language_id(docs, fitted_model), "key", "language", "accepted"
    )
    assert actual == [(n, code, True) for n, _, code, _ in rows]


def test_classifies_held_out_documents_without_labels(spark, sample_dir):
    docs = queries.read_table(spark, sample_dir, "documents")
    fitted_model = fit_language_model(
        docs.filter("doc_id % 2 = 0"), docs_per_language=30
    )
    null_language = lit(None).cast("string")
    held_out_docs = docs.filter("doc_id % 2 = 1")
    result = identify_languages(
        held_out_docs, fitted_model, col("lang"), null_language, col("source")
    )
    assert result.selectExpr("avg(int(key = language))").first()[0] > 0.97


@pytest.mark.parametrize("name", ["document", "page"])
def test_queries_accept_nearly_all_rows(spark, sample_dir, name):
    predictions = getattr(queries, f"{name}_languages")(spark, sample_dir)
    n_rows, acceptance_rate = predictions.selectExpr(
        "count(*)", "avg(int(accepted))"
    ).first()
    assert (
        n_rows == queries.read_table(spark, sample_dir, f"{name}s").count()
        and acceptance_rate > 0.99
    )
