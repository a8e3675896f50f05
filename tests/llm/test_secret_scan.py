import hashlib
import random
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stockflow.llm import trigram_index
from stockflow.llm.queries import secret_report
from stockflow.llm.secret_scan import (
    DEFAULT_RULES,
    SecretRule,
    find_secrets,
    redact_secrets,
)
from stockflow.llm.trigram_queries import AND, MATCH_ALL, build_trigram_query
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_filter_preserves_rows,
    to_multiset,
    make_documents_df,
)
from tests.support import get_physical_plan

# All credentials in this file are dummy test values.
HEX = "0123456789abcdef" * 2
ACCESS = "AKIA" + "TEST" * 4
FRAGMENTS = [
    *(
        "token",
        "TOKEN",
        "Api_Key",
        "apikey",
        "passwd",
        "ſecret",
        "secret",
        "password",
        "AKIA",
    ),
    *(
        "=",
        ":",
        " = ",
        '"',
        "'",
        " ",
        "\n",
        "abc",
        "abcdef",
        "😀",
        "é",
        HEX,
        HEX[:23],
        ACCESS,
    ),
    *("ghp_" + "x" * 36, "xoxb-" + "1" * 10, "db://user:made-up@host"),
]
ASSIGNMENT_PATTERN = (
    r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)
BASE_RULES = {
    "assign": (ASSIGNMENT_PATTERN, 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}


def reference_secret_scan(doc_id, text):
    rules = [SecretRule(kind, *rule) for kind, rule in BASE_RULES.items()] + list(
        DEFAULT_RULES[3:]
    )
    spans = sorted(
        (
            match.start(0 if rule.kind in BASE_RULES else rule.group),
            rule_idx,
            match.end(rule.group),
        )
        for rule_idx, rule in enumerate(rules)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    )
    findings = [
        (rule_idx, f"{rules[rule_idx].kind}:{start}:{end}")
        for start, rule_idx, end in spans
    ]
    base_spans = ",".join(
        entry for rule_idx, entry in findings if rule_idx < len(BASE_RULES)
    )
    counts = [
        sum(rule_idx == base_idx for rule_idx, _ in findings)
        for base_idx in range(len(BASE_RULES))
    ]
    digest = hashlib.sha256(base_spans.encode()).hexdigest()
    return doc_id, *counts, digest, ",".join(entry for _, entry in findings)


def holds(query, text):
    if isinstance(query, str):
        return query in text
    return (all if query.operator == AND else any)(
        holds(term, text) for term in query.terms
    )


def test_secret_report_matches_full_scan_without_python_udfs(
    spark, folder_with, sample_rows, as_on_a_cluster
):
    rng = random.Random(4)
    doc_ids = [None, *range(-70, 300)]
    random_rows = [
        (rng.choice(doc_ids), "".join(rng.choices(FRAGMENTS, k=25))) for _ in range(500)
    ]
    rows = [
        *sample_rows,
        *EDGE_CASE_ROWS,
        *random_rows,
        *random_rows[:20],
        (5, f"é {HEX} " * 20_000),
    ]
    rows.append((6, "token:token: abcdefg"))
    rows += [
        (2000 + n, " " * (trigram_index.STRIP_BYTES - n) + ACCESS) for n in range(6)
    ]
    report_df = secret_report(
        spark, folder_with(documents=make_documents_df(spark, rows))
    )
    assert to_multiset(report_df) == Counter(
        reference_secret_scan(*row) for row in rows
    )
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(report_df))


def test_assignment_span_includes_key_but_only_value_is_redacted(spark, folder_with):
    docs_df = make_documents_df(spark, [(1, f'😀 Token = "{HEX}" password=short')])
    spans = "assign:2:43,hex:11:43"
    report_df = secret_report(spark, folder_with(documents=docs_df))
    assert to_multiset(report_df) == {
        (1, 1, 0, 1, hashlib.sha256(spans.encode()).hexdigest(), spans): 1
    }
    assert (
        redact_secrets(docs_df, mask="#").first().text
        == '😀 Token = "#" password=short'
    )


def test_index_returns_only_candidates_with_all_required_trigrams(spark):
    rows = [(1, "a TOKEN="), (2, "tok ken="), (3, "oke"), (64, "kia aki"), (65, None)]
    docs_df = make_documents_df(spark, rows)
    candidates_df = trigram_index.find_candidates(
        docs_df, [build_trigram_query("token=.+"), build_trigram_query("AKIA")]
    )
    assert {row.doc_id: row.passes for row in candidates_df.collect()} == {
        1: [True, False],
        64: [False, True],
    }
    assert to_multiset(trigram_index.build_posting_lists(docs_df, ["tok", "aki"])) == {
        ("tok", 0, 6): 1,
        ("aki", 1, 1): 1,
    }


@pytest.mark.parametrize(
    "pattern", ["[0-9a-f]{24,}", "ab.cd", "abc|d", "(abc)?x", "[^a]bc", "éab"]
)
def test_pattern_without_required_trigram_builds_match_all_query(pattern):
    assert build_trigram_query(pattern) == MATCH_ALL


def test_trigram_query_expands_alternations_and_optionals():
    assert build_trigram_query("api_?key").trigrams() == {
        "api",
        "pi_",
        "i_k",
        "_ke",
        "pik",
        "ike",
        "key",
    }
    assert build_trigram_query("X(?:ab|cd).*z{3,}").trigrams() == {"xab", "xcd", "zzz"}


PATTERNS = st.recursive(
    st.sampled_from(["a", "B", "abc", "cab", "[ab]", "[a-k]", ".", r"\d"]),
    lambda inner: st.one_of(
        st.lists(inner, min_size=2, max_size=4).map("".join),
        st.tuples(inner, inner).map(lambda pair: "({}|{})".format(*pair)),
        st.tuples(inner, st.sampled_from(["?", "*", "+", "{2}", "{2,3}", "{4}"])).map(
            lambda pair: "(?:{}){}".format(*pair)
        ),
    ),
    max_leaves=8,
)


@settings(deadline=None, max_examples=300)
@given(PATTERNS, st.data())
def test_trigram_query_has_no_false_negatives(pattern, data):
    text = data.draw(
        st.from_regex(pattern, fullmatch=True, alphabet=st.characters(codec="ascii"))
    )
    assert holds(build_trigram_query(pattern), text.lower())


def test_redaction_merges_overlapping_secrets_and_preserves_other_rows(spark):
    redactions = {
        (1, f'😀 token = "{HEX}"﻿ and {ACCESS}'): '😀 token = "#"﻿ and #',
        (908, f"{HEX}﻿ é"): "#﻿ é",
        (None, f"﻿secret: x-{HEX}-y z"): "﻿secret: # z",
    }
    docs_df = make_documents_df(
        spark, [*EDGE_CASE_ROWS[:6], *EDGE_CASE_ROWS[7:], *redactions, *redactions]
    )
    redacted_rows = [(doc_id, text) for (doc_id, _), text in redactions.items()] * 2
    result_df = redact_secrets(docs_df, mask="#")
    assert_filter_preserves_rows(
        result_df, docs_df, [*EDGE_CASE_ROWS[:6], *EDGE_CASE_ROWS[7:], *redacted_rows]
    )


@pytest.mark.parametrize(
    "rule", [SecretRule("pin", r"pin (\d+)", 1), SecretRule("pin", r"\d{4}")]
)
def test_custom_rules_match_with_or_without_trigram_index(spark, rule):
    (row,) = find_secrets(
        make_documents_df(spark, [(1, "a pin 1234")]), [rule]
    ).collect()
    assert row.spans == [("pin", 6, 10)]
