"""Empty-input tests for every report, and an end-to-end test of the corpus pipeline."""

from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import length
from tokenizers import Tokenizer

import corpus_pipeline
from stockflow.llm import queries
from stockflow.llm.documents import vocabulary_file
from stockflow.llm.fingerprints import fingerprint_documents
from tests.llm.support import EDGE_CASE_ROWS, make_documents_df, pages, prose, table

REPORTS = [
    queries.license_report,
    queries.contamination_report,
    queries.packing_plan,
    queries.secret_report,
    queries.page_texts,
    queries.archive_report,
    queries.duplicate_report,
    queries.token_report,
    queries.language_report,
    corpus_pipeline.run,
]


def corpus(spark, rows):
    docs_df = table(spark, rows, "doc_id long, text string, lang string")
    return docs_df.withColumn("n_chars", length("text").cast("long"))


def benchmark(spark, items):
    return table(spark, items, "item_id long, text string")


@pytest.mark.parametrize("report", REPORTS)
def test_empty_tables_return_empty_results(spark, folder_with, report):
    factories = {"documents": corpus, "pages": pages, "benchmark": benchmark}
    data_dir = folder_with(
        **{name: factory(spark, []) for name, factory in factories.items()}
    )
    assert report(spark, data_dir).collect() == []


def test_empty_table_returns_no_fingerprints(spark):
    assert fingerprint_documents(make_documents_df(spark, [])).collect() == []


def test_pipeline_filters_at_each_stage_and_packs_remaining_documents(
    spark, folder_with, tmp_path
):
    benchmark_text = prose(50, 30)
    clean_rows = [
        (n, prose(n, 900, lang), lang) for n, lang in enumerate(["aa", "bb"] * 8)
    ]
    rows = [
        *clean_rows,
        *(
            (doc_id, text, None)
            for doc_id, text in EDGE_CASE_ROWS
            if doc_id not in (904, 905, 907)
        ),
        (100, "12345 ###", "aa"),
        (101, clean_rows[0][1].upper(), "aa"),
        (102, clean_rows[1][1] + " lou", "bb"),
        (103, f"{prose(103, 500)} {benchmark_text}", "aa"),
        # This password is a dummy test value.
        (104, f"{prose(104, 80)} password: not-a-real-one", "aa"),
    ]
    docs_df = corpus(spark, rows)
    data_dir = folder_with(
        documents=docs_df, benchmark=benchmark(spark, [(1, benchmark_text)])
    )
    chunks = corpus_pipeline.run(spark, data_dir, str(tmp_path / "out")).collect()
    remaining_rows, dropped_by_stage = docs_df.toArrow().to_pylist(), []
    for stage_name, _ in corpus_pipeline.STAGES[:-1]:
        stage_output = pq.read_table(Path(tmp_path, "out", stage_name))
        assert stage_output.column_names == docs_df.columns
        doc_ids, remaining_rows = [
            row["doc_id"] for row in remaining_rows
        ], stage_output.to_pylist()
        for row in remaining_rows:
            doc_ids.remove(row["doc_id"])
        dropped_by_stage.append(set(doc_ids))
    assert dropped_by_stage == [
        {100, 901, 902, 903, None},
        {101, 102, 908},
        {103},
        set(),
    ]
    assert all(row["n_chars"] == len(row["text"]) for row in remaining_rows)
    (redacted_text,) = (row["text"] for row in remaining_rows if row["doc_id"] == 104)
    assert redacted_text.endswith("password: [REDACTED]")
    tokenizer = Tokenizer.from_file(str(vocabulary_file(queries.PACKING_TOKENIZER)))
    packed_ids = b"".join(
        chunk.ids for chunk in sorted(c for c in chunks if c.doc_id == 104)
    )
    assert np.frombuffer(packed_ids, "<u4").tolist() == [
        *tokenizer.encode(redacted_text).ids,
        2,
    ]
    assert sum(chunk.start == 0 for chunk in chunks) == len(remaining_rows)
