"""Tests for benchmark decontamination. All questions and names are synthetic."""

from skytally.llm import decontamination, queries
from skytally.llm.decontamination import contamination_report, drop_contaminated
from skytally.llm.templates import with_template
from skytally.runtime.scratch import materialize
from tests.llm.corpus import documents, generate_text, table, with_conflicting_columns
from tests.support import get_physical_plan, collect_sorted_rows

ITEMS_SCHEMA = "item_id long, text string"
QUESTION_TEMPLATE = (
    "{0} cycles {2} {4} to the old mill while {1} cycles {3} {4} to the lake. "
    "How much farther than {5} does {6} ride altogether?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Ilse", "Omar", 12, 7, "km", "Omar", "Ilse"
)
NUMBERS = "1 1 2 3 5 8 13 21 34 55 89 144 233 377"


def surround_with_filler(passage):
    return f"{generate_text(passage, 30)}. {passage} {generate_text(len(passage), 30)}"


def test_replaces_numbers_names_and_units_with_typed_placeholders(spark):
    docs = documents(
        spark, [(1, "If Mary Jane pays $1,200.50 for two kg, ÉMILE gets 5%.")]
    )
    ((template,),) = collect_sorted_rows(with_template(docs), "template")
    expected = (
        "if <name> pays <unit> <number> for <number> <unit> émile gets <number> <unit>"
    )
    assert " ".join(template) == expected


def test_flags_substitutions_only_when_consistent(spark):
    cases = [
        (ORIGINAL_QUESTION, [1], False),
        (ORIGINAL_QUESTION.upper(), [1], False),
        (ORIGINAL_QUESTION.lower().replace(" ", " \n"), [1], False),
        (" ".join(ORIGINAL_QUESTION.split()[3:17]), [1], False),
        (
            QUESTION_TEMPLATE.format(
                "Ana Ruiz", "Bo", 3.5, "nine", "miles", "Bo", "Ana Ruiz"
            ),
            [1],
            True,
        ),
        (QUESTION_TEMPLATE.format("Ana", "Bo", 3, 9, "miles", "Kim", "Lee"), [], False),
        (QUESTION_TEMPLATE.format("Bo", "Bo", 3, 9, "miles", "Bo", "Bo"), [], False),
        (" ".join(ORIGINAL_QUESTION.split()[:10]), [], False),
        ("Who painted the blue Harbour?", [2], True),
        ("Yes.", [], False),
        (NUMBERS, [4], False),
        (" ".join(map(str, range(50, 90))), [], False),
    ]
    items = [
        (1, ORIGINAL_QUESTION),
        (2, "Who painted the blue Bridge?"),
        (3, "Yes."),
        (4, NUMBERS),
    ]
    docs = documents(
        spark, [(n, surround_with_filler(case[0])) for n, case in enumerate(cases)]
    )
    report = contamination_report(docs, table(spark, ITEMS_SCHEMA, items))
    assert collect_sorted_rows(report.drop("matched_tokens")) == [
        (n, bool(item_ids), item_ids, is_variant)
        for n, (_, item_ids, is_variant) in enumerate(cases)
    ]


def test_handles_edge_case_rows(spark):
    rows = [
        (None, ORIGINAL_QUESTION),
        (1, None),
        (2, ""),
        (3, ORIGINAL_QUESTION),
        (3, ORIGINAL_QUESTION),
        (3, "clean"),
    ]
    rows.append((4, f"{generate_text('long', 100_000)} {ORIGINAL_QUESTION}"))
    docs = with_conflicting_columns(documents(spark, rows))
    items = table(
        spark,
        ITEMS_SCHEMA,
        [(None, ORIGINAL_QUESTION), (None, ORIGINAL_QUESTION), (1, None), (2, "")],
    )
    clean_docs = drop_contaminated(docs, with_conflicting_columns(items))
    assert clean_docs.columns == docs.columns
    assert collect_sorted_rows(clean_docs, "doc_id", "text") == [
        (1, None),
        (2, ""),
        (3, "clean"),
    ]
    assert drop_contaminated(docs, items.limit(0)).count() == len(rows)
    assert contamination_report(docs.limit(0), items).isEmpty()


def test_query_flags_contaminated_documents_without_python_udfs(
    spark, sample_dir, monkeypatch
):
    def check_plan_and_materialize(df):
        assert "Python" not in get_physical_plan(
            df
        ) and "Arrow" not in get_physical_plan(df)
        return materialize(df)

    monkeypatch.setattr(decontamination, "materialize", check_plan_and_materialize)
    report = check_plan_and_materialize(queries.benchmark_leaks(spark, sample_dir))
    docs = collect_sorted_rows(
        queries.read_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    items = collect_sorted_rows(queries.read_table(spark, sample_dir, "benchmark"))
    items = [(item_id, item.casefold()) for item_id, item in items]
    docs = [(doc_id, text.casefold()) for doc_id, text in docs]
    expected = [
        (doc_id, [n for n, item in items if item in text]) for doc_id, text in docs
    ]
    assert any(item_ids for _, item_ids in expected)
    assert collect_sorted_rows(report, "doc_id", "item_ids") == expected
