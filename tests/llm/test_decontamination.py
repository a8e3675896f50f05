import random
import re
import unicodedata
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql.functions import xxhash64

from stockflow.llm import bloom
from stockflow.llm.decontamination import (
    COMMON_SHINGLE_ITEMS,
    ContainmentRule,
    drop_contaminated,
    find_contamination,
    shingle_items,
    sketch_items,
)
from stockflow.llm.queries import contamination_report
from stockflow.sources.workspace import stage
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_filter_preserves_rows,
    to_multiset,
    make_documents_df,
    prose,
    table,
)

BENCHMARK_ITEMS = [
    (item_id, prose(item_id, num_words))
    for item_id, num_words in enumerate([9, 14, 20, 37, 70, 300])
]


def brute_force_matches(rows, items, rule=ContainmentRule()):
    def tokenize(text):
        return re.findall(r"\w+", unicodedata.normalize("NFKC", text or "").casefold())

    def make_shingles(tokens, width):
        return set(zip(*(tokens[shift:] for shift in range(width))))

    tokenized_items = [
        (item_id, tokenize(text)) for item_id, text in items if tokenize(text)
    ]
    widths = {min(len(item), rule.shingle_words) for _, item in tokenized_items}
    matches = Counter()
    for doc_id, text in rows:
        doc_shingles = {width: make_shingles(tokenize(text), width) for width in widths}
        for item_id, item in tokenized_items:
            width = min(len(item), rule.shingle_words)
            containment = len(make_shingles(item, width) & doc_shingles[width]) / len(
                make_shingles(item, width)
            )
            if containment >= rule.threshold:
                matches[doc_id, item_id, containment] += 1
    return matches


def make_benchmark_df(spark, items):
    return table(spark, items, "item_id long, text string")


def generate_noisy_contaminated_docs():
    rng = random.Random(1)
    for doc_id in range(120):
        words = rng.choice(BENCHMARK_ITEMS)[1].upper().split()
        for _ in range(rng.randint(0, 1 + len(words) // 12)):
            words[rng.randrange(len(words))] = "changed"
        filler = prose(1000 + doc_id, rng.choice([1, 50, 5000]))
        yield doc_id, f"{filler} “{'  '.join(words)}” {filler}"


def test_sample_report_matches_brute_force(spark, sample, sample_rows):
    items = pq.read_table(f"{sample}/benchmark.parquet").to_pydict()
    expected = brute_force_matches(sample_rows, zip(items["item_id"], items["text"]))
    assert expected and to_multiset(contamination_report(spark, sample)) == expected


def test_finds_all_matches_near_threshold_and_in_edge_case_rows(spark, as_on_a_cluster):
    items = [
        *BENCHMARK_ITEMS,
        BENCHMARK_ITEMS[0],
        (None, prose(908, 20)),
        (7, None),
        (8, "?"),
        (9, "中文 句子"),
    ]
    rows = [*generate_noisy_contaminated_docs(), *EDGE_CASE_ROWS]
    expected = brute_force_matches(rows, items)
    assert (
        min(containment for *_, containment in expected) == 0.8
        and expected[908, None, 1.0] == 2
    )
    assert (
        to_multiset(
            find_contamination(
                make_documents_df(spark, rows), make_benchmark_df(spark, items)
            )
        )
        == expected
    )


def test_finds_all_matches_with_saturated_bloom_filter_and_custom_rule(
    spark, monkeypatch
):
    monkeypatch.setattr(bloom, "MAX_BITS", 64)
    rows = list(generate_noisy_contaminated_docs())[:30]
    rule = ContainmentRule(shingle_words=3, threshold=0.5)
    matches_df = find_contamination(
        make_documents_df(spark, rows), make_benchmark_df(spark, BENCHMARK_ITEMS), rule
    )
    assert to_multiset(matches_df) == brute_force_matches(rows, BENCHMARK_ITEMS, rule)


def test_sketches_exclude_template_shared_by_all_items(spark):
    items = [(n, f"{prose(500, 20)} {prose(n, 30)}") for n in range(60)]
    shingled_df = stage(
        shingle_items(make_benchmark_df(spark, items), ContainmentRule()), "items"
    )
    sketches = sketch_items(shingled_df, ContainmentRule()).collect()
    assert len({row.item for row in sketches}) == len(items)
    assert max(Counter(row.hash for row in sketches).values()) < COMMON_SHINGLE_ITEMS


def test_finds_all_matches_with_templated_items_and_duplicate_documents(
    spark, as_on_a_cluster
):
    template = prose(500, 40)
    items = [(n, f"{template} {prose(n, n)}") for n in range(30)]
    texts = [template, *(f"{prose(700 + n, 50)} {text}" for n, text in items[::7])]
    rows = list(enumerate(texts * 20))
    expected = brute_force_matches(rows, items)
    assert {item_id for doc_id, item_id, _ in expected if doc_id == 0} == set(range(10))
    assert (
        to_multiset(
            find_contamination(
                make_documents_df(spark, rows), make_benchmark_df(spark, items)
            )
        )
        == expected
    )


def test_drops_only_contaminated_rows(spark):
    words = BENCHMARK_ITEMS[3][1].split()
    clean_rows = [(1, " ".join(words[:18])), (2, " ".join(words[18:])), *EDGE_CASE_ROWS]
    docs_df = make_documents_df(
        spark,
        [*clean_rows, (908, BENCHMARK_ITEMS[3][1]), (None, BENCHMARK_ITEMS[2][1])],
    )
    assert_filter_preserves_rows(
        drop_contaminated(docs_df, make_benchmark_df(spark, BENCHMARK_ITEMS)),
        docs_df,
        clean_rows,
    )


def test_empty_benchmark_returns_no_matches(spark):
    assert find_contamination(
        make_documents_df(spark, EDGE_CASE_ROWS), make_benchmark_df(spark, [])
    ).isEmpty()


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    hashes_df = spark.range(20_000).select("id", xxhash64("id").alias("hash"))
    bloom_filter = bloom.BloomFilter.of(hashes_df.filter("id < 1000"))
    hit_indices = bloom_filter.find(
        hashes_df.toArrow()["hash"].to_numpy().view(np.uint64)
    )
    assert hit_indices[:1000].tolist() == list(range(1000)) and len(hit_indices) < 1005
