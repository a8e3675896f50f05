import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given
from hypothesis import strategies as st

from stockflow.llm import arrays


@given(st.lists(st.integers(0, 20)), st.integers(1, 30))
def test_slices_cover_input_and_respect_weight_limit(weights, limit):
    parts = [
        weights[part] for part in arrays.slices_by_weight(np.array(weights, int), limit)
    ]
    assert sum(parts, []) == weights
    assert all(len(part) == 1 or 0 < len(part) and sum(part) <= limit for part in parts)


def test_sliced_array_round_trips_through_byte_buffer():
    values = pa.array([b"skip", b"ab", b"", b"c"])[1:]
    assert arrays.from_byte_buffer(*arrays.to_byte_buffer(values)).to_pylist() == [
        b"ab",
        b"",
        b"c",
    ]


def test_split_batches_work_with_arrow_string_functions():
    texts = [f"Text {i} " * 5000 for i in range(9)]
    parts = [
        pc.ascii_lower(part).to_pylist()
        for part in arrays.split_text_batches(pa.array(texts))
    ]
    assert len(parts) > 2 and sum(parts, []) == [text.lower() for text in texts]


def test_word_cache_computes_each_word_once_and_is_correct_after_eviction(monkeypatch):
    computed_words = []

    def compute_lengths(words):
        computed_words.extend(words.to_pylist())
        return pc.binary_length(words)

    def look_up(*words):
        values, indices = cache.look_up(pa.array(words))
        return values.take(indices).to_pylist()

    cache = arrays.WordCache(compute_lengths)
    assert look_up("a", "bb", "a") == [1, 2, 1] and look_up("ccc", "bb") == [3, 2]
    assert computed_words == [b"a", b"bb", b"ccc"]
    monkeypatch.setattr(arrays, "MEMO_BYTES", 30)
    assert look_up("ccc", "a", "dddd") == [3, 1, 4]
    assert computed_words[3:] == [b"ccc", b"dddd"]
