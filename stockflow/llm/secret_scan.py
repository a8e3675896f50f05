"""Detect and redact credentials without running Python on the executors.

Each rule's regex runs only on the candidate documents selected by a trigram index. Rules with no
required trigram fall back to a full scan.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    decode,
    encode,
    inline,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
)

from stockflow.functions.windows import before, so_far
from stockflow.llm import trigram_index
from stockflow.llm.documents import document_key, unique_column_name, sanitize_text
from stockflow.llm.trigram_queries import MATCH_ALL, build_trigram_query
from stockflow.operators.joins import union_by_name
from stockflow.sources.workspace import stage


@dataclass(frozen=True)
class SecretRule:
    """A detection rule for one kind of secret.

    Attributes:
        kind: Name of the secret type.
        pattern: A regex that behaves the same in Python and Java and never matches an empty string.
        group: Capture group containing the secret. It must end where the match ends; use a
            lookahead for trailing context.
        min_length: Minimum secret length. Shorter matches are dropped but still consume their text.
        whole_match: Report the whole match as the span. Redaction still masks only the secret.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False

    def __post_init__(self) -> None:
        compiled = re.compile(self.pattern)
        if compiled.fullmatch("") or not 0 <= self.group <= compiled.groups:
            raise ValueError(
                f"rule {self.kind} matches empty text or lacks group {self.group}"
            )


# Generic secret patterns, followed by the published formats of widely used credentials.
DEFAULT_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=6,
        whole_match=True,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
    SecretRule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("google", r"AIza[A-Za-z0-9_-]{35}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("url_password", r"://[^\s:/@]++:([^\s/@]++)(?=@)", group=1),
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----([A-Za-z0-9+/=\s]+)",
        1,
        16,
    ),
)


def find_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = DEFAULT_RULES
) -> DataFrame:
    """Return ``doc_id`` and the secret ``spans`` for each row. Null or empty texts have no spans.

    Each span has a ``kind``, a ``start`` and an exclusive ``end``, measured in code points. Each
    rule reports its leftmost non-overlapping matches. Spans are sorted by start, then rule order.
    Duplicate rows and null ids are preserved; empty input gives empty output.
    """
    kinds = lit([rule.kind for rule in rules])
    whole_match = lit([rule.whole_match for rule in rules])[col("rule")]
    start = when(whole_match, col("match_start")).otherwise(col("start")).alias("start")

    def label_span(span: Column) -> Column:
        fields = {"kind": kinds[span.rule], "start": span.start, "end": span.end}
        return struct(*(value.alias(name) for name, value in fields.items()))

    sorted_spans = sort_array(collect_list(struct(start, "rule", "end")))
    spans_df = (
        _find_spans(docs, rules)
        .groupBy("document")
        .agg(transform(sorted_spans, label_span).alias("spans"))
    )
    return (
        docs.select(document_key().alias("document"))
        .join(spans_df, "document", "left")
        .select("document.doc_id", coalesce("spans", array()).alias("spans"))
    )


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    mask: str = "[REDACTED]",
) -> DataFrame:
    """Replace each run of overlapping secrets with a single ``mask``. Null texts stay null."""
    key_col = unique_column_name(docs, "document")
    ranges_col = unique_column_name(docs, "redaction")
    preceding_window = before(Window.partitionBy("document").orderBy("start", "end"))
    covered_end = col("covered")
    gap = struct(
        coalesce(covered_end, lit(0)).alias("start"), col("start").alias("end")
    )
    gaps = collect_list(when(covered_end.isNull() | (col("start") > covered_end), gap))
    trailing_range = struct(
        F.max("end").alias("start"), lit(None).cast("long").alias("end")
    )
    unmasked_ranges_df = (
        _find_spans(docs, rules)
        .withColumn("covered", F.max("end").over(preceding_window))
        .groupBy(col("document").alias(key_col))
        .agg(array_append(sort_array(gaps), trailing_range).alias(ranges_col))
    )
    redacted_text = array_join(_substrings(sanitize_text(), col(ranges_col)), mask)
    return (
        docs.join(
            stage(unmasked_ranges_df, "redactions"),
            document_key() == col(key_col),
            "left",
        )
        .withColumn(
            "text", when(col(ranges_col).isNull(), col("text")).otherwise(redacted_text)
        )
        .drop(key_col, ranges_col)
    )


def _find_spans(docs: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Return ``document``, ``rule`` index, ``start`` and ``end`` per secret in distinct documents.

    ``match_start`` is the start of the full regex match that contains the secret.
    """
    if not rules:
        raise ValueError("give at least one rule")
    queries = {
        rule_idx: build_trigram_query(rule.pattern)
        for rule_idx, rule in enumerate(rules)
    }
    indexed_queries = {
        rule_idx: query for rule_idx, query in queries.items() if query != MATCH_ALL
    }
    scans = []
    if indexed_queries:
        indexed_filters = {
            rule_idx: col("passes")[i] for i, rule_idx in enumerate(indexed_queries)
        }
        scans.append(
            (
                trigram_index.find_candidates(docs, list(indexed_queries.values())),
                indexed_filters,
            )
        )
    if unindexed_filters := {
        rule_idx: lit(True) for rule_idx in queries if rule_idx not in indexed_queries
    }:
        scans.append((docs, unindexed_filters))
    matches_df = union_by_name(
        [_find_matches(df, rules, rule_filters) for df, rule_filters in scans]
    ).distinct()
    end = F.sum("advance").over(
        so_far(Window.partitionBy("document", "rule").orderBy("place"))
    )
    start = (col("end") - col("length")).alias("start")
    match_start = (col("end") - col("matched")).alias("match_start")
    return (
        matches_df.withColumn("end", end)
        .filter(col("length") >= lit([rule.min_length for rule in rules])[col("rule")])
        .select("document", "rule", match_start, start, "end")
    )


def _find_matches(
    df: DataFrame, rules: Sequence[SecretRule], rule_filters: dict[int, Column]
) -> DataFrame:
    """Return one row per regex match.

    ``matched`` is the match length, ``length`` is the secret length and ``advance`` is the distance
    from the end of the previous match to the end of this one.
    """
    text = col("text")

    def measure_matches(rule_idx: int) -> Column:
        rule = rules[rule_idx]
        parts = {
            "gap": split(text, rule.pattern),
            "match": regexp_extract_all(text, lit(rule.pattern), 0),
            "secret": regexp_extract_all(text, lit(rule.pattern), rule.group),
        }
        lengths = (
            transform(texts, length).alias(name) for name, texts in parts.items()
        )
        rule_matches = struct(
            lit(rule_idx).alias("rule"), arrays_zip(*lengths).alias("lengths")
        )
        return when(rule_filters[rule_idx] & text.rlike(rule.pattern), rule_matches)

    matches_by_rule = array_compact(array(*map(measure_matches, rule_filters)))
    advance = col("of.gap") + col("of.match")
    return (
        df.select(document_key().alias("document"), inline(matches_by_rule))
        .select("document", "rule", posexplode("lengths").alias("place", "of"))
        .withColumns({"advance": advance, "matched": col("of.match")})
        .withColumn("length", col("of.secret"))
        .drop("of")
        .dropna(subset="advance")
    )


def _substrings(text: Column, ranges: Column) -> Column:
    """Extract code point ranges from ``text``. A null ``end`` means the end of the text.

    UTF-32 gives constant-time offsets, whereas ``substring`` on a string would rescan from the
    start for every range.
    """
    byte_order_mark = lit("\ufeff".encode("utf-32-be"))

    def extract_range(utf32: Column, span: Column) -> Column:
        num_bytes = coalesce(4 * span.end, length(utf32)) - 4 * span.start
        span_bytes = substring(
            utf32, (4 * span.start + 1).cast("int"), num_bytes.cast("int")
        )
        return decode(concat(byte_order_mark, span_bytes), "UTF-32")

    encoded_once = array(encode(text, "UTF-32"))
    substrings = transform(
        encoded_once,
        lambda utf32: transform(ranges, lambda span: extract_range(utf32, span)),
    )
    return substrings[0]
