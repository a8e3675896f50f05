import random
import statistics
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stockflow.llm.documents import vocabulary_file
from stockflow.llm.encoder import Encoder
from stockflow.llm.packing import PackingSettings, assign_to_sequences, pack_documents
from stockflow.llm.queries import PACKING_TOKENIZER, packing_plan
from tests.llm.support import EDGE_CASE_ROWS, to_multiset, make_documents_df, prose


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(str(vocabulary_file(PACKING_TOKENIZER)))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def sum_contiguous_lengths(pieces):
    """Sum the lengths of ``(key, start, length)`` pieces by key, asserting they are contiguous."""
    totals = Counter()
    for key, start, length in sorted(pieces):
        assert start == totals[key] and length > 0
        totals[key] += length
    return totals


@given(st.lists(st.integers(1, 40), max_size=40), st.integers(1, 16))
def test_packs_each_token_once_into_minimum_number_of_sequences(lengths, capacity):
    pieces = list(assign_to_sequences(lengths, PackingSettings(capacity=capacity)))
    assert sum_contiguous_lengths(piece[:3] for piece in pieces) == dict(
        enumerate(lengths)
    )
    sequence_lengths = sum_contiguous_lengths(
        (piece.sequence, piece.offset, piece.length) for piece in pieces
    )
    assert len(sequence_lengths) == -(-sum(lengths) // capacity)
    assert max(sequence_lengths.values(), default=0) <= capacity


def test_assigns_document_to_lowest_cost_sequence_with_capacity():
    settings = PackingSettings(capacity=10, linear_cost=1, quadratic_cost=1)
    # Sequences [6] and [4, 3] cost 42 and 32, so the first 2 goes to the fuller but cheaper one.
    # That leaves it without capacity for the second 2.
    assert [
        piece.sequence for piece in assign_to_sequences([6, 4, 3, 2, 2], settings)
    ] == [0, 1, 1, 1, 0]


def test_balances_costs_better_than_first_fit_and_splits_few_documents():
    rng = random.Random(3)
    settings = PackingSettings()
    lengths = [min(int(rng.lognormvariate(6, 1)) + 1, 2000) for _ in range(2000)]
    pieces = list(assign_to_sequences(lengths, settings))
    balanced_costs = Counter()
    first_fit_bins = defaultdict(list)
    for piece in pieces:
        balanced_costs[piece.sequence] += settings.cost(piece.length)
    for length in sorted(lengths, reverse=True):
        candidate_bins = (
            bin_id
            for bin_id in range(2000)
            if sum(first_fit_bins[bin_id]) + length <= 4096
        )
        first_fit_bins[next(candidate_bins)].append(length)
    first_fit_costs = [
        sum(map(settings.cost, sequence)) for sequence in first_fit_bins.values()
    ]
    assert statistics.pstdev(balanced_costs.values()) < 0.3 * statistics.pstdev(
        first_fit_costs
    )
    assert len({piece.document for piece in pieces if piece.start}) < 0.05 * len(
        lengths
    )


def test_sample_packing_plan_matches_reference_tokenizer(
    spark, sample, sample_rows, ids_of
):
    pieces = packing_plan(spark, sample).collect()
    token_ids = {doc_id: np.array(ids_of(text), "<u4") for doc_id, text in sample_rows}
    assert sum_contiguous_lengths(piece[:3] for piece in pieces) == {
        doc_id: len(token_ids[doc_id]) for doc_id in token_ids
    }
    for piece in pieces:
        assert piece.doc_tokens == len(token_ids[piece.doc_id])
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.doc_id][piece.start :][: piece.length]
        )
    sequence_lengths = sum_contiguous_lengths(
        (piece.sequence_id, piece.offset, piece.length) for piece in pieces
    )
    assert max(
        sequence_lengths.values()
    ) == 4096 and sequence_lengths.total() > 4096 * (len(sequence_lengths) - 1)


def test_packing_is_order_independent_with_edge_cases_and_many_duplicates(
    spark, ids_of
):
    rows = [
        *EDGE_CASE_ROWS,
        *[(1, "again")] * 500,
        *((n, prose(n, 3 * n)) for n in range(2, 60)),
    ]
    encoder = Encoder(vocabulary_file(PACKING_TOKENIZER))
    settings = PackingSettings(capacity=256, pool_bytes=2000)
    pieces = pack_documents(make_documents_df(spark, rows), encoder, settings).collect()
    packed_tokens = Counter(
        (piece.doc_id, piece.doc_tokens, pos, token)
        for piece in pieces
        for pos, token in enumerate(
            np.frombuffer(piece.ids, "<u4").tolist(), piece.start
        )
    )
    encoded_docs = [(doc_id, ids_of(text)) for doc_id, text in rows]
    assert packed_tokens == Counter(
        (doc_id, len(ids), *indexed_token)
        for doc_id, ids in encoded_docs
        for indexed_token in enumerate(ids)
    )
    sequence_lengths = sum_contiguous_lengths(
        (piece.sequence_id, piece.offset, piece.length) for piece in pieces
    )
    assert max(sequence_lengths.values()) == 256
    reordered_df = pack_documents(
        make_documents_df(spark, rows[::-1]).repartition(5), encoder, settings
    )
    assert to_multiset(reordered_df) == Counter(map(tuple, pieces))
