"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = {
    "aa": "ba ko ri mu sen dal ith or".split(),
    "bb": "ché lou pré an vi ois ren que".split(),
    "cc": "да ни ко ль ст ов ри ме".split(),
}

# Names that operators use for intermediate or output columns.
CONFLICTING_COLUMN_NAMES = (
    "block chunk component copy count Document document_ end fingerprint hash hashes host "
    "page payload pool prediction redaction row rule scan score seed spans start"
).split()


def prose(seed: int, num_words: int, lang: str = "aa") -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ". ", ".\n"]) for word in words
    ).strip()


EDGE_CASE_ROWS = [
    (901, None),
    (902, ""),
    (903, " \t\r\n "),
    (904, "x"),
    (905, "İSTANBUL ΟΔΟΣ ǅ é 😀😀 中文，句子。   \x00\x1c ﻿end"),
    (906, prose(906, 30_000)),
    (907, "a" * 50_000),
    (908, prose(908, 40)),
    (908, prose(908, 40)),
    (908, prose(909, 40)),
    (None, prose(910, 40)),
    (None, None),
    (-5, prose(911, 40)),
    (2**63 - 1, prose(912, 40)),
]


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame of ``doc_id``, ``text`` and columns with conflicting names."""
    return table(spark, rows, "doc_id long, text string")


def pages(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, rows, "page_id long, url string, html string")


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    arrow_table = spark.createDataFrame(list(rows), schema).toArrow()
    extra_columns = {name: lit(name) for name in CONFLICTING_COLUMN_NAMES}
    return (
        spark.createDataFrame(arrow_table, schema)
        .coalesce(3)
        .withColumns(extra_columns)
    )


def to_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows into a Counter of tuples for order-independent comparison."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def assert_filter_preserves_rows(
    filtered_df: DataFrame, input_df: DataFrame, expected: Iterable[tuple]
) -> None:
    """Assert that a filter returns the expected IDs and texts, with all other columns unchanged."""
    assert filtered_df.columns == input_df.columns
    assert to_multiset(filtered_df) == Counter(
        (*row, *CONFLICTING_COLUMN_NAMES) for row in expected
    )
