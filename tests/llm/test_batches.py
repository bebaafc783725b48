import pyarrow as pa
from hypothesis import given, settings, strategies

from skytally.llm import memo
from skytally.llm.batches import iter_slice_bounds, hash_words

TEXT_FRAGMENTS = strategies.sampled_from(
    [*"aAéÉ\x00\x08\t\r\x0e\x1c \xa0", "abcdefg", "x" * 33]
)


@settings(max_examples=300, deadline=None, database=None)
@given(strategies.lists(strategies.lists(TEXT_FRAGMENTS).map("".join), min_size=1))
def test_hashes_match_if_and_only_if_words_match(texts):
    hashes, offsets = hash_words(pa.array(texts))
    words = [text.encode().lower().split() for text in texts]
    assert (offsets[1:] - offsets[:-1]).tolist() == [len(row) for row in words]
    pairs = set(zip(sum(words, []), hashes.tolist()))
    assert len(pairs) == len(set(hashes)) == len({word for word, _ in pairs})


def test_oversized_text_gets_its_own_slice():
    texts = pa.array(["ab", None, "cd", "too long", "e"])
    assert list(iter_slice_bounds(texts, 4)) == [slice(0, 3), slice(3, 4), slice(4, 5)]


def test_cache_evicts_least_recently_used_keys(monkeypatch):
    monkeypatch.setattr(memo, "_MOST_ENTRIES", 2)
    cache, computed_keys = memo.ArrowCache(), []

    def to_upper(keys):
        computed_keys.extend(keys.to_pylist())
        return pa.array([key.upper() for key in keys.to_pylist()], pa.string())

    for keys in ["aba", "cb", "", "abc"]:
        results = cache.apply(to_upper, pa.array(list(keys), pa.string()))
        assert results.to_pylist() == list(keys.upper())
    assert computed_keys == list("abca")
