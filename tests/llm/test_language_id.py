import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stockflow.llm import language_id
from stockflow.llm.documents import vocabulary_file
from stockflow.llm.language_id import (
    identify_languages,
    filter_by_language,
    train_language_model,
)
from stockflow.llm.lattice import Lattice, Vocabulary, blockwise_log_likelihood
from stockflow.llm.queries import LANGUAGE_VOCABULARY, language_report
from tests.llm.support import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    assert_filter_preserves_rows,
    make_documents_df,
    prose,
    table,
)

TINY_VOCABULARY = Vocabulary([b"ab", b"aba", b"ba", b"abab", b"bbb", b"cab"])
WEIGHTS = np.log(
    np.random.default_rng(9).dirichlet(np.ones(len(TINY_VOCABULARY.pieces)), 2)
).T
LABELLED_DOCS = [
    (n, prose(n, 60, lang), lang) for n, lang in enumerate(list(SYLLABLES) * 30)
]


def make_labelled_df(spark, rows):
    return table(spark, rows, "doc_id long, text string, lang string")


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        *LABELLED_DOCS,
        (None, None, "dd"),
        (1, "123", "dd"),
        (2, prose(2, 50), None),
    ]
    vocabulary = Vocabulary.from_ranks(vocabulary_file(LANGUAGE_VOCABULARY))
    return train_language_model(
        make_labelled_df(spark, rows), vocabulary, docs_per_language=10
    )


def enumerate_segmentations(word):
    if not word:
        yield []
    for piece_id, piece in enumerate(TINY_VOCABULARY.pieces):
        if word.startswith(piece):
            yield from (
                [piece_id, *rest]
                for rest in enumerate_segmentations(word[len(piece) :])
            )


@settings(deadline=None)
@given(st.lists(st.text("abcé", max_size=7).map(str.encode), min_size=1, max_size=5))
def test_lattice_likelihoods_and_expected_counts_match_brute_force(words):
    lattice = Lattice(TINY_VOCABULARY, pa.array(words))
    expected_counts = np.zeros(len(TINY_VOCABULARY.pieces))
    likelihoods = [
        sum(np.exp(WEIGHTS[path].sum(axis=0)) for path in enumerate_segmentations(word))
        for word in words
    ]
    assert np.allclose(lattice.log_likelihoods(WEIGHTS), np.log(likelihoods))
    for count, (word, likelihood) in enumerate(zip(words, likelihoods)):
        for path in enumerate_segmentations(word):
            np.add.at(
                expected_counts,
                path,
                count * math.exp(WEIGHTS[path, 0].sum()) / likelihood[0],
            )
    assert np.allclose(
        lattice.expected_counts(WEIGHTS[:, 0], np.arange(len(words))), expected_counts
    )


@settings(deadline=None)
@given(st.text("abc", min_size=1, max_size=40).map(str.encode), st.integers(1, 9))
def test_blockwise_log_likelihood_matches_full_lattice(word, block_bytes):
    (expected,) = Lattice(TINY_VOCABULARY, pa.array([word])).log_likelihoods(WEIGHTS)
    assert np.allclose(
        blockwise_log_likelihood(TINY_VOCABULARY, word, WEIGHTS, block_bytes), expected
    )


def test_document_score_matches_single_lattice_over_full_text(spark):
    model = language_id.LanguageModel(
        TINY_VOCABULARY, tuple("stuvwxyz"), np.tile(WEIGHTS, 4), np.zeros(8)
    )
    texts = [
        "abab cab, bbba",
        "cab" * 900 + " ba",
        "ab" * (language_id.MAX_LATTICE_CELLS // 16 + 9),
    ]
    log_likelihoods = Lattice(
        TINY_VOCABULARY, pa.array([f" {text}" for text in texts])
    ).log_likelihoods(WEIGHTS)
    expected = [
        -best / math.log(2) / (len(text) + 1)
        for best, text in zip(log_likelihoods.max(1), texts)
    ]
    rows = sorted(
        identify_languages(make_documents_df(spark, enumerate(texts)), model).collect()
    )
    assert [row.bits_per_byte for row in rows] == pytest.approx(expected, abs=1e-6)


def test_held_out_accuracy_on_sample(spark, sample):
    columns = pq.read_table(f"{sample}/documents.parquet").to_pydict()
    true_labels = dict(zip(columns["doc_id"], columns["lang"]))
    rows = language_report(spark, sample).collect()
    assert sorted(row.doc_id for row in rows) == sorted(true_labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        > 0.98
    )


def test_held_out_labels_do_not_leak_into_training(spark, folder_with):
    rows = [
        (doc_id, text, "leak" if zlib.crc32(b"%d" % doc_id) % 4 == 2 else lang)
        for doc_id, text, lang in LABELLED_DOCS
    ]
    report = language_report(
        spark, folder_with(documents=make_labelled_df(spark, rows))
    ).collect()
    assert {row.doc_id: row.lang_pred for row in report} == {
        n: lang for n, _, lang in LABELLED_DOCS
    }


def test_model_is_normalized_and_skips_languages_without_alphabetic_text(model):
    assert model.languages == ("aa", "bb", "cc")
    assert np.allclose(np.exp(model.log_probabilities, dtype=float).sum(axis=0), 1)


def test_sampling_keeps_every_language_despite_duplicates_and_non_alphabetic_rows(
    spark,
):
    rows = (
        [(1, "abab", "x")] * 3000
        + [(2, "bbb", "y")]
        + [(n, str(n), "y") for n in range(3000)]
    )
    model = train_language_model(
        make_labelled_df(spark, rows), TINY_VOCABULARY, docs_per_language=2, passes=1
    )
    assert model.languages == ("x", "y")


def test_handles_edge_case_rows(spark, model):
    noisy_text = " %%% 1234567 ".join(prose(5, 30, "bb").upper().split())
    docs_df = make_documents_df(
        spark, [*EDGE_CASE_ROWS, (1, "12 ?! 😀"), (2, noisy_text)]
    )
    rows = identify_languages(docs_df, model).collect()
    undetermined = Counter(
        (row.doc_id, row.score) for row in rows if row.lang_pred == "und"
    )
    assert undetermined == Counter((doc_id, 0.0) for doc_id in (901, 902, 903, None, 1))
    assert len(rows) == len(EDGE_CASE_ROWS) + 2 and all(
        0 <= row.score <= 1 for row in rows
    )
    assert {(906, "aa", 1.0), (2, "bb", 1.0)} <= {row[:3] for row in rows}


def test_filter_keeps_only_target_languages(spark, model):
    target_rows = [
        (1, prose(1, 40, "cc")),
        (1, prose(1, 40, "cc")),
        (None, prose(2, 40, "bb")),
    ]
    target_rows.append((8, f"{prose(8, 6, 'bb')} 4761598977407687 f3ef4d6b2755a36d"))
    other_row = (1, prose(3, 40, "aa"))
    unknown_rows = [(6, "这是一个中文句子。" * 9), (7, "zxq wjf " * 30)]
    docs_df = make_documents_df(
        spark, [*target_rows, other_row, *unknown_rows, (4, None), (5, "...")]
    )
    assert_filter_preserves_rows(
        filter_by_language(docs_df, model, ["bb", "cc"]), docs_df, target_rows
    )
    assert_filter_preserves_rows(
        filter_by_language(docs_df, model), docs_df, [*target_rows, other_row]
    )


def test_tie_breaks_alphabetically_and_is_filtered_as_low_confidence(spark):
    tied_model = train_language_model(
        make_labelled_df(spark, [(1, "abab", "y"), (2, "abab", "x")]), TINY_VOCABULARY
    )
    docs_df = make_documents_df(spark, [(1, "ab ba")])
    assert identify_languages(docs_df, tied_model).first()[:3] == (1, "x", 0.5)
    assert filter_by_language(docs_df, tied_model).isEmpty()


def test_no_labels_predicts_undetermined_and_too_many_languages_raises(
    spark, monkeypatch
):
    empty_model = train_language_model(
        make_labelled_df(spark, [(1, "abc", None)]), TINY_VOCABULARY
    )
    assert identify_languages(
        make_documents_df(spark, [(1, "abc")]), empty_model
    ).first() == (1, "und", 0, None)
    monkeypatch.setattr(language_id, "MAX_LANGUAGES", 2)
    with pytest.raises(ValueError, match="languages"):
        train_language_model(make_labelled_df(spark, LABELLED_DOCS), TINY_VOCABULARY)
