import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stockflow.llm import byte_windows
from stockflow.llm.byte_windows import NUM_LEVELS, MIN_VOTES, WINDOW_BYTES, Windows
from stockflow.llm.fingerprints import (
    Digester,
    fingerprint_documents,
    digest_similarity,
)
from tests.llm.support import EDGE_CASE_ROWS, make_documents_df, prose, table

RANKS = np.random.default_rng(10).permutation(NUM_LEVELS)
TEXTS = st.text("ab é", max_size=90) | st.integers(0, 60).map(lambda n: prose(n, n))
CORPUS = [(n, prose(n, 300)) for n in range(30)]


@pytest.fixture(scope="module")
def digester(spark):
    return Digester.fit(make_documents_df(spark, CORPUS))


def sliding_windows(text):
    data = text.encode().ljust(WINDOW_BYTES, b"\xff")
    return [
        data[offset : offset + WINDOW_BYTES]
        for offset in range(len(data) - WINDOW_BYTES + 1)
    ]


def entropy_level(window):
    return sum(
        round(8 * count * math.log2(count)) for count in Counter(window).values()
    )


def reference_selected_windows(text):
    windows = sliding_windows(text)
    ranked = [
        (RANKS[entropy_level(window)], offset) for offset, window in enumerate(windows)
    ]
    runs = (
        ranked[max(start, 0) : start + WINDOW_BYTES]
        for start in range(1 - WINDOW_BYTES, len(windows))
    )
    return [
        windows[offset]
        for (_, offset), votes in Counter(map(min, runs)).items()
        if votes >= MIN_VOTES
    ]


@settings(deadline=None, max_examples=60)
@given(st.lists(TEXTS, min_size=1), st.sampled_from([7, 64, 1000]))
def test_features_match_reference_for_any_block_size(texts, block_size):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(byte_windows, "BLOCK", block_size)
        doc_indices, hashes = Windows.of(pa.array(texts)).features(RANKS)
    expected = [
        (doc_index, window)
        for doc_index, text in enumerate(texts)
        for window in reference_selected_windows(text)
    ]
    assert doc_indices.tolist() == [doc_index for doc_index, _ in expected]
    windows = [window for _, window in expected]
    assert len(set(zip(hashes, windows))) == len(set(hashes)) == len(set(windows))


def test_rare_entropy_levels_rank_first_and_constant_windows_last(digester):
    counts = Counter(
        entropy_level(window) for _, text in CORPUS for window in sliding_windows(text)
    )
    counts_by_rank = [
        counts[level] for level in sorted(counts, key=digester.ranks.__getitem__)
    ]
    assert (
        counts_by_rank == sorted(counts_by_rank)
        and digester.ranks[entropy_level(b"-" * WINDOW_BYTES)] == NUM_LEVELS - 1
    )


def test_similarity_reflects_content_overlap(spark, digester):
    text = prose(100, 400)
    other_text = prose(101, 400)
    long_text = prose(102, 20_000)
    cases = {
        "same": (long_text, long_text, 1, 1),
        "empty": (None, "", 1, 1),
        "half": (
            text,
            text[: len(text) // 2] + other_text[: len(text) // 2],
            0.35,
            0.65,
        ),
        "passage": (long_text[50_000:51_500], long_text, 0.45, 1),
        "swapped": (long_text, long_text[50_000:51_500], 0.45, 1),
        "unrelated": (text, other_text, 0, 0.05),
        "unrelated and long": (long_text, prose(103, 20_000), 0, 0.05),
        "short": ("x", long_text, 0, 0),
    }
    rows = [(name, *case[:2]) for name, case in cases.items()]
    pairs_df = table(spark, rows, "n string, a string, b string")
    scores = dict(
        pairs_df.select(
            "n", digest_similarity(digester.digest("a"), digester.digest("b"))
        ).collect()
    )
    for name, (*_, min_score, max_score) in cases.items():
        assert min_score <= scores[name] <= max_score, name
    assert scores["passage"] == scores["swapped"]


def test_digest_depends_only_on_text_and_grows_with_length(spark, digester):
    rows = fingerprint_documents(
        make_documents_df(spark, EDGE_CASE_ROWS), digester
    ).collect()
    reversed_rows = fingerprint_documents(
        make_documents_df(spark, EDGE_CASE_ROWS[::-1]), digester
    ).collect()
    assert rows == reversed_rows[::-1] and [row.doc_id for row in rows] == [
        doc_id for doc_id, _ in EDGE_CASE_ROWS
    ]
    digests = dict(rows)
    assert digests[901] == digests[902] != digests[904] and len(digests[907]) == 256
    assert len(digests[906]) > 30 * 256
