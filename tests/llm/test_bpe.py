import unicodedata
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies

from skytally.llm import bpe, queries
from skytally.llm.batches import splitmix64
from skytally.llm.perfect_hash import PerfectHash
from tests.llm.corpus import documents, table, with_conflicting_columns
from tests.support import get_physical_plan, collect_sorted_rows


def encode_text(tokenizer, text):
    return tokenizer.encode(pa.array([text]))[0].tolist()


@pytest.mark.parametrize("size", [1, 2, 3, 10, 5000])
def test_perfect_hash_is_minimal(size):
    keys = splitmix64(np.arange(size, dtype=np.uint64))
    assert sorted(PerfectHash(keys).slots(keys)) == list(range(size))


def test_in_vocabulary_words_skip_merging(tokenizer, monkeypatch):
    monkeypatch.setattr(bpe.Tokenizer, "merge", lambda *_: pytest.fail("merged"))
    assert encode_text(tokenizer, " the house") == [
        tokenizer.ranks[b" the"],
        tokenizer.ranks[b" house"],
    ]


@settings(max_examples=300, deadline=None, database=None)
@given(strategies.text() | strategies.text("ab 's\n\t\x1c\x85\xa0é1!"))
def test_token_ids_match_tiktoken(tokenizer, independent_encoding, text):
    text = "".join(char for char in text if unicodedata.category(char) != "Cn")
    assert encode_text(tokenizer, text) == independent_encoding.encode_ordinary(text)


def test_edge_case_rows_round_trip(spark, tokenizer, independent_encoding):
    texts = [
        None,
        "",
        " ",
        "a" * 100_000,
        "<|endoftext|>",
        "\x00🙂漢字\r\n" * 90_000,
        "x",
        "x",
    ]
    docs = with_conflicting_columns(
        documents(spark, list(zip([None, 1, 2, 3, 4, 5, 6, 6], texts)))
    )
    result = bpe.decode(bpe.encode(docs, tokenizer), tokenizer)
    assert get_physical_plan(result).count("token_ids(") == 1
    rows = collect_sorted_rows(result, "text", "token_ids", "decoded", "tokens")
    assert len(rows) == len(texts)
    for text, ids, decoded, passthrough in rows:
        assert ids == independent_encoding.encode_ordinary(text or "")
        assert (decoded.decode(), passthrough) == (text or "", "mine")
    assert (
        bpe.decode(bpe.encode(documents(spark, []), tokenizer), tokenizer).collect()
        == []
    )


def test_unknown_ids_decode_to_null(spark, tokenizer):
    id_lists = [[tokenizer.ranks[b"\xc3"]], [], None, [-1], [10**7], [1, None]]
    df = table(spark, "n int, token_ids array<int>", list(enumerate(id_lists)))
    actual = [
        decoded
        for _, decoded in collect_sorted_rows(bpe.decode(df, tokenizer), "n", "decoded")
    ]
    assert actual == [b"\xc3", b"", None, None, None, None]


def test_rejects_vocabulary_with_missing_byte_tokens():
    with pytest.raises(ValueError, match="256"):
        bpe.Tokenizer({b"a": 0})


def test_query_encodes_each_document_once(spark, sample_dir, independent_encoding):
    def build_expected_row(doc_id, text):
        ids = independent_encoding.encode_ordinary(text)
        digests = [
            sha256(part.encode()).hexdigest()
            for part in (",".join(map(str, ids)), text)
        ]
        return doc_id, len(ids), *digests

    result = queries.bpe_round_trip(spark, sample_dir)
    docs = collect_sorted_rows(
        queries.read_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    assert get_physical_plan(result).count("there_and_back(") == 1
    assert "Exchange" not in get_physical_plan(result)
    assert collect_sorted_rows(result) == [build_expected_row(*doc) for doc in docs]
