import corpus_pipeline
from skytally.runtime.scratch import materialize
from tests.llm.corpus import generate_text, table, with_conflicting_columns
from tests.support import collect_sorted_rows

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ITEM = generate_text("item", 20)
PASSAGE = generate_text("passage", 60)
TEXTS = {
    None: generate_text("no id", 40),
    1: f"{generate_text(1, 80)}\n{PASSAGE}",
    2: f"{PASSAGE}\n{generate_text(2, 80)}",
    3: f"{generate_text(1, 80)}\n{PASSAGE}",
    4: generate_text(4, 100),
    5: f"{generate_text(4, 100)} more",
    6: f"{generate_text(6, 50)} {ITEM}",
    7: None,
    8: "",
    9: "1234 5678",
    10: generate_text(10, 150_000),
}


def write_dataset(spark, output_dir, rows):
    docs = with_conflicting_columns(table(spark, DOCUMENTS_SCHEMA, rows))
    docs.write.parquet(f"{output_dir}/documents.parquet")
    items = table(spark, "item_id long, text string", [(1, ITEM)])
    items.write.parquet(f"{output_dir}/benchmark.parquet")
    return docs


def test_each_stage_processes_previous_stage_output(
    spark, tmp_path, independent_encoding
):
    rows = [
        (n, text, "en" if n != 2 else None, None, len(text or ""))
        for n, text in TEXTS.items()
    ]
    docs = write_dataset(spark, tmp_path, rows + [rows[4]])
    input_dtypes, doc_ids_by_stage = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, str(tmp_path)))
        doc_ids_by_stage[name] = [
            doc_id for (doc_id,) in collect_sorted_rows(docs, "doc_id")
        ]

    assert doc_ids_by_stage == {
        "language_id": [None, 1, 2, 3, 4, 4, 5, 6, 10],
        "line_dedup": [None, 1, 2, 4, 4, 5, 6, 10],
        "near_dedup": [None, 1, 2, 4, 6, 10],
        "decontamination": [None, 1, 2, 4, 10],
        "bpe_encoding": [None, 1, 2, 4, 10],
    }
    for doc_id, ids, *rest in collect_sorted_rows(
        docs, "doc_id", "token_ids", "n_chars", "round_trip", "doc"
    ):
        text = generate_text(2, 80) if doc_id == 2 else TEXTS[doc_id]
        assert (independent_encoding.decode(ids), *rest) == (
            text,
            len(text),
            True,
            "mine",
        )


def test_empty_corpus_produces_no_tokens(spark, tmp_path):
    write_dataset(spark, tmp_path, [])
    assert (
        collect_sorted_rows(corpus_pipeline.run(spark, str(tmp_path)), "token_ids")
        == []
    )
