"""Detect license tags and notices with a single Aho-Corasick pass over each text's words."""

import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    col,
    create_map,
    get,
    lit,
    transform,
)

from stockflow.llm.arrays import map_texts
from stockflow.llm.license_expressions import (
    TERMS_BY_FAMILY,
    LicenseTerms,
    evaluate_expression,
)

MENTION, NOTICE, TAG = "mention", "notice", "tag"
CONFIDENCE_BY_KIND = {MENTION: 0.5, NOTICE: 0.8, TAG: 1.0}

# Short phrases that suggest a license family without identifying a specific license.
MENTION_PHRASES = {
    "cc-by": ("cc by",),
    "gpl": ("general public license",),
    "reserved": ("all rights reserved",),
}

# License names and opening phrases, lowercased and stripped of punctuation.
NOTICE_PHRASES = {
    "agpl": ("affero general public license", "agpl 3 0", "agplv3"),
    "apache": ("apache license", "apache licence", "apache 2 0"),
    "bsd": (
        "bsd license",
        "bsd 2 clause",
        "bsd 3 clause",
        "redistribution and use in source",
    ),
    "cc-by": ("creative commons attribution", "creativecommons org licenses by"),
    "cc-by-nc": (
        "cc by nc",
        "attribution noncommercial",
        "creativecommons org licenses by nc",
    ),
    "cc-by-nd": (
        "cc by nd",
        "attribution noderivatives",
        "creativecommons org licenses by nd",
    ),
    "cc-by-sa": (
        "cc by sa",
        "attribution sharealike",
        "creativecommons org licenses by sa",
    ),
    "cc0": ("cc0 1 0", "creativecommons org publicdomain zero"),
    "epl": ("eclipse public license",),
    "gfdl": ("gnu free documentation license",),
    "gpl": ("gnu general public license", "gnu gpl", "gplv2", "gplv3"),
    "isc": ("isc license",),
    "lgpl": (
        "lesser general public license",
        "library general public license",
        "lgplv3",
    ),
    "mit": (
        "mit license",
        "mit licence",
        "permission is hereby granted free of charge",
    ),
    "mpl": ("mozilla public license",),
    "unlicense": ("free and unencumbered software released into the public domain",),
}

TAG_PHRASE = "spdx license identifier"
_TAG_LINE_PATTERN = re.compile(
    rb"spdx-license-identifier[ \t]*:([^\r\n]*)", re.IGNORECASE
)

# Lowercases A-Z and replaces non-alphanumeric ASCII characters with spaces.
_NORMALIZATION_TABLE = re.sub(rb"[^a-z0-9\x80-\xff]", b" ", bytes(range(256)).lower())

_FINDING_FIELDS = {
    "kind": pa.string(),
    "label": pa.string(),
    "word": pa.int64(),
    "terms": pa.int32(),
}
_SCAN_ARROW_TYPE = pa.struct(
    {"n_words": pa.int64(), "findings": pa.list_(pa.struct(_FINDING_FIELDS))}
)
_SCAN_DDL = "n_words long, findings array<struct<kind string, label string, word long, terms int>>"


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``findings``, ``terms`` and ``score`` for each row.

    Each finding has a ``kind``, a ``label`` (the license family), a ``word`` (the zero-based index
    of its first word) and its :class:`LicenseTerms`. ``score`` is the highest CONFIDENCE_BY_KIND
    value among the findings. Malformed tags are ignored. A text with no findings, including a null
    or empty one, gets null terms and a score of 0.

    Requires no shuffle. Duplicate rows and null ids are preserved; empty input gives empty output.
    """
    automaton = _build_automaton()

    def scan_batch(texts: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.large_binary()).to_pylist()
        return pa.array(
            [_scan_text(automaton, text) for text in encoded], _SCAN_ARROW_TYPE
        )

    scanned_df = docs.select(
        "doc_id", map_texts("text", scan_batch, _SCAN_DDL).alias("scan")
    )
    confidence_map = create_map(
        *(lit(item) for pair in CONFIDENCE_BY_KIND.items() for item in pair)
    )
    max_confidence = array_max(
        transform("findings", lambda finding: confidence_map[finding["kind"]])
    )
    term_names = lit([terms.name.lower() for terms in LicenseTerms])
    return scanned_df.select("doc_id", "scan.*").withColumns(
        {
            "terms": get(term_names, _governing_terms()),
            "score": coalesce(max_confidence, lit(0.0)),
        }
    )


def _governing_terms() -> Column:
    """Return the most restrictive terms among tags, falling back to grants, then all findings.

    Grants take priority over "all rights reserved" because many licenses include that phrase.
    """
    tags = F.filter("findings", lambda finding: finding["kind"] == TAG)
    grants = F.filter(
        "findings", lambda finding: finding["terms"] != LicenseTerms.RESERVED.value
    )
    return coalesce(
        *(array_min(findings["terms"]) for findings in (tags, grants, col("findings")))
    )


def _build_automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for kind, phrase_map in (
        (MENTION, MENTION_PHRASES),
        (NOTICE, NOTICE_PHRASES),
        (TAG, {None: [TAG_PHRASE]}),
    ):
        for label, phrases in phrase_map.items():
            for phrase in phrases:
                automaton.add_word(f" {phrase} ", (kind, label, len(phrase.split())))
    automaton.make_automaton()
    return automaton


def _scan_text(
    automaton: ahocorasick.Automaton, text: bytes
) -> tuple[int, list[tuple]]:
    words = text.translate(_NORMALIZATION_TABLE).split()
    normalized = f" {b' '.join(words).decode('latin-1')} "
    findings, tag_word_indices = [], []
    words_consumed = position = 0
    for end, (kind, label, phrase_length) in automaton.iter(normalized):
        words_consumed += normalized.count(" ", position + 1, end + 1)
        position = end
        if kind == TAG:
            tag_word_indices.append(words_consumed - phrase_length)
        else:
            findings.append(
                (kind, label, words_consumed - phrase_length, TERMS_BY_FAMILY[label])
            )
    if tag_word_indices:
        findings.extend(_parse_spdx_tags(text, tag_word_indices))
    return len(words), findings


def _parse_spdx_tags(text: bytes, tag_word_indices: list[int]) -> Iterator[tuple]:
    """Parse SPDX tags from the raw text, since normalization strips parentheses and newlines."""
    in_word = np.frombuffer(
        b" " + text.translate(_NORMALIZATION_TABLE), np.uint8
    ) != ord(" ")
    starts = np.flatnonzero(in_word[1:] & ~in_word[:-1])[tag_word_indices].tolist()
    for word_idx, start, end in zip(tag_word_indices, starts, [*starts[1:], len(text)]):
        if tag_match := _TAG_LINE_PATTERN.match(text, start, end):
            try:
                verdict = evaluate_expression(tag_match[1].decode())
            except ValueError:
                continue
            yield from (
                (TAG, label, word_idx, verdict.terms)
                for label in sorted(verdict.labels)
            )
