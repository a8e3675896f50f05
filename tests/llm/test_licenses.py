import re
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from stockflow.llm.license_expressions import LicenseTerms, evaluate_expression
from stockflow.llm.licenses import scan_licenses
from stockflow.llm.queries import license_report
from tests.llm.support import EDGE_CASE_ROWS, make_documents_df
from tests.support import get_physical_plan

BASE_LICENSE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}


def reference_license_scan(doc_id, text):
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    matches = [
        (pos, label)
        for phrase, label in BASE_LICENSE_PHRASES.items()
        for pos in range(len(words))
        if words[pos : pos + len(phrase.split())] == phrase.split()
    ]
    positions = [pos for pos, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    first_pos = min(positions, default=None)
    last_pos = max(positions, default=None)
    return doc_id, len(words), len(matches), first_pos, last_pos, labels


def test_base_phrase_detection_matches_reference_scan(spark, folder_with, sample_rows):
    texts = [
        "CC-BY cc\n\nby_cc cc by",
        "éCC BY cc bye",
        "All Rights—Reserved ALL rights reserved",
    ]
    rows = [
        *sample_rows,
        *EDGE_CASE_ROWS,
        *enumerate(texts),
        (7, "a General Public License. " * 3000),
    ]
    report = license_report(
        spark, folder_with(documents=make_documents_df(spark, rows))
    ).collect()
    assert Counter(row[:6] for row in report) == Counter(
        reference_license_scan(*row) for row in rows
    )
    for row in report:
        assert set(filter(None, row.base_labels.split(","))) <= set(
            row.labels.split(",")
        )
        assert 0 <= row.score <= 1 and (row.score > 0) == bool(row.labels)


def test_spdx_tags_override_notices_and_grants_override_rights_reserved(spark):
    texts = [
        "é /* SPDX-License-Identifier: (GPL-2.0+ OR MIT) */\nGNU General Public License",
        "All rights reserved. Released under the MIT License.",
        "Licensed under CC BY-NC 4.0.",
        "All rights reserved.",
        "SPDX-License-Identifier: (MIT OR\nZlib)",
        None,
    ]
    scanned_df = scan_licenses(make_documents_df(spark, enumerate(texts)))
    rows = sorted(scanned_df.collect())
    assert [(row.terms, row.score) for row in rows] == [
        ("permissive", 1.0),
        ("permissive", 0.8),
        ("restricted", 0.8),
        ("reserved", 0.5),
        (None, 0.0),
        (None, 0.0),
    ]
    tags = [
        (finding.label, finding.word)
        for finding in rows[0].findings
        if finding.kind == "tag"
    ]
    assert tags == [("gpl", 1), ("mit", 1)]
    assert (
        "Exchange" not in get_physical_plan(scanned_df)
        and get_physical_plan(scanned_df).count("ArrowEvalPython") == 1
    )


@pytest.mark.parametrize(
    ("expression", "terms"),
    [
        ("MIT OR GPL-3.0-only AND CC-BY-NC-SA-4.0", LicenseTerms.PERMISSIVE),
        ("(MIT OR GPL-3.0-only) AND CC-BY-NC-4.0", LicenseTerms.RESTRICTED),
        ("MIT and GPL-2.0 WITH Classpath-exception-2.0", LicenseTerms.WEAK_COPYLEFT),
        ("GPL-2.0 WITH Made-up-exception", LicenseTerms.COPYLEFT),
        ("LicenseRef-ours AND MIT", LicenseTerms.UNKNOWN),
        ("CC0-1.0-->", LicenseTerms.PUBLIC_DOMAIN),
        pytest.param(
            "(" * 5000 + "MIT" + ")" * 5000, LicenseTerms.PERMISSIVE, id="deep"
        ),
    ],
)
def test_evaluates_spdx_expressions(expression, terms):
    assert evaluate_expression(expression).terms == terms


@pytest.mark.parametrize(
    "text", ["", "MIT OR", "OR MIT", "(MIT", "()", "(A OR B) WITH C", "(A B)"]
)
def test_rejects_malformed_expressions(text):
    with pytest.raises(ValueError):
        evaluate_expression(text)


@given(
    st.lists(
        st.lists(st.sampled_from(["MIT", "GPL", "CC0", "X"]), min_size=1), min_size=1
    )
)
def test_and_binds_tighter_than_or(clauses):
    expression = " OR ".join(" AND ".join(clause) for clause in clauses)
    expected = max(
        min(evaluate_expression(license_id).terms for license_id in clause)
        for clause in clauses
    )
    assert evaluate_expression(expression).terms == expected
