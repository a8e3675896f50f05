import random
from collections import Counter
from functools import cache
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers

from stockflow.llm.documents import vocabulary_file
from stockflow.llm.encoder import Encoder
from stockflow.llm.queries import COUNTING_TOKENIZER, PACKING_TOKENIZER, token_report
from stockflow.llm.token_counts import count_tokens
from tests.llm.support import EDGE_CASE_ROWS, to_multiset, make_documents_df

FRAGMENTS = [
    *("<|endoftext|>", "<|", "'re", "'", "s", "word", "Σ", "é", "́", "😀", "中", "123"),
    *(" ", " ", "  ", "\n", "\t", " ", " ", "\x85", "\x1c", ".", ",", "...", "!"),
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2)).map("".join)
parametrize_tokenizers = pytest.mark.parametrize(
    "name", [COUNTING_TOKENIZER, PACKING_TOKENIZER]
)


@cache
def library(name):
    return Tokenizer.from_file(str(vocabulary_file(name)))


@cache
def encoder(name):
    return Encoder(vocabulary_file(name))


def reference_token_ids(name, text):
    return library(name).encode(text or "", add_special_tokens=False).ids


def reference_token_counts(name, rows):
    docs = ((doc_id, text or "") for doc_id, text in rows)
    return Counter(
        (doc_id, len(text.encode()), len(reference_token_ids(name, text)))
        for doc_id, text in docs
    )


@parametrize_tokenizers
@settings(deadline=None, max_examples=300)
@given(st.lists(TEXTS, min_size=1))
def test_segment_encoding_matches_reference_tokenizer(name, texts):
    token_ids, offsets = encoder(name).encode(pa.array(texts))
    encoded = [token_ids[start:end].tolist() for start, end in pairwise(offsets)]
    assert encoded == [reference_token_ids(name, text) for text in texts]


@parametrize_tokenizers
def test_large_batch_of_uncached_segments_matches_reference_tokenizer(name):
    rng = random.Random(3)
    chars = [
        chr(code_point)
        for code_point in (*range(0x250), *range(0x300, 0x400), *range(0xF40, 0xF90))
    ]
    alphabet = [*FRAGMENTS * 40, *chars, *"İ각\u1100\u1161\u11a8\ufb2c" * 20]
    texts = ["".join(rng.choices(alphabet, k=rng.randint(0, 60))) for _ in range(4000)]
    token_ids, offsets = Encoder(vocabulary_file(name)).encode(pa.array(texts))
    encoded = [token_ids[start:end].tolist() for start, end in pairwise(offsets)]
    assert encoded == [reference_token_ids(name, text) for text in texts]


def test_encoder_rejects_tokenizer_that_cannot_split_at_word_boundaries(tmp_path):
    tokenizer = Tokenizer.from_file(str(vocabulary_file(COUNTING_TOKENIZER)))
    tokenizer.normalizer = normalizers.Strip()
    tokenizer.save(str(tmp_path / "stripping.json"))
    with pytest.raises(ValueError, match="word by word"):
        Encoder(tmp_path / "stripping.json")


def test_token_report_matches_reference_tokenizer(spark, folder_with, sample_rows):
    rows = [
        *sample_rows,
        *EDGE_CASE_ROWS,
        (1, " the" * 1024),
        (2, " the" * 1025),
        (3, "a😀 " * 30_000),
    ]
    report_rows = token_report(
        spark, folder_with(documents=make_documents_df(spark, rows))
    ).collect()
    assert Counter(row[:3] for row in report_rows) == reference_token_counts(
        COUNTING_TOKENIZER, rows
    )
    assert all(row.over_limit == (row.n_tokens > 1024) for row in report_rows)


@parametrize_tokenizers
def test_token_counts_are_exact_across_chunk_boundaries_and_widened_overlaps(
    spark, name
):
    rng = random.Random(8)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randint(0, 90))) for _ in range(600)]
    texts += [
        "a" * 900,
        " " * 700 + "x",
        "<|endoftext|>" * 40,
        "12" * 200 + " end of it all " * 9,
    ]
    rows = [*enumerate(texts), (None, texts[-1]), (None, texts[-1]), (None, texts[-2])]
    counts_df = count_tokens(
        make_documents_df(spark, rows), encoder(name), chunk_chars=40, overlap_chars=28
    )
    assert to_multiset(counts_df) == reference_token_counts(name, rows)
