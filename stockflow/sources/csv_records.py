"""Split CSV lines into records in parallel, using the same grammar regardless of file size.

A record ends at LF or CRLF outside quotes. A quote opens a field only as its first character, so an
inch mark is plain text. Quotes inside a quoted field are doubled. Blank lines are skipped.

Files are always read line by line. When a quoted field spans lines, each input split is reduced to
its effect on the quote state, so only those per-split summaries need sorting into file order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    element_at,
    lag,
    lead,
    left,
    length,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    size,
    sort_array,
    struct,
    when,
)

from stockflow.functions.windows import so_far
from stockflow.sources.workspace import stage

LINE_READ_OPTIONS = {"lineSep": "\n"}

_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!"))[^,]*+'
_COMPLETE_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
_SPLIT_KEY = ("part", "split")


class DeliveryError(ValueError):
    """Raised when a delivery is invalid and must not be loaded."""


def with_split_location(text_df: DataFrame) -> DataFrame:
    """Tag lines read with LINE_READ_OPTIONS with their file name (``part``) and ``split`` offset."""
    return text_df.select(
        col("_metadata.file_name").alias("part"),
        col("_metadata.file_block_start").alias("split"),
        col("value").alias("text"),
    )


def records(lines: DataFrame, header: Sequence[str]) -> DataFrame:
    """Return the ``text`` of each non-header record, with a ``line_no`` that sorts in file order.

    ``lines`` must come directly from :func:`with_split_location`. Raises :class:`DeliveryError` if
    a file is missing the ``header`` or ends inside a quoted field.
    """
    text = col("text")
    is_blank = text.rlike(r"\A\s*+\z")
    is_header = text.rlike(
        r"\A\uFEFF?" + ",".join(f'"?{name}"?' for name in header) + r"\r?\z"
    )
    file_stats = (
        lines.filter(~is_blank)
        .groupBy("part")
        .agg(
            bool_or(is_header).alias("headed"),
            bool_or(_ends_inside_quotes(text)).alias("spans_lines"),
        )
    )
    file_missing_header, has_multiline_records = file_stats.agg(
        F.min(when(~col("headed"), col("part"))), bool_or("spans_lines")
    ).first()
    if file_missing_header:
        raise DeliveryError(
            f"{file_missing_header}: the header is not {','.join(header)}"
        )
    records_df = lines.withColumn("sequence", monotonically_increasing_id())
    if has_multiline_records:
        records_df = _reassemble_multiline_records(stage(records_df, "csv-lines"))
    text_without_cr = when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(
        text
    )
    return records_df.filter(~is_blank & ~is_header).select(
        struct(*_SPLIT_KEY, "sequence").alias("line_no"), text_without_cr.alias("text")
    )


def _ends_inside_quotes(line: Column) -> Column:
    return line.contains('"') & ~line.rlike(_COMPLETE_RECORD_PATTERN)


def _reassemble_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge lines into records within each split, then merge the few that cross split boundaries."""
    open_from_unquoted = _ends_inside_quotes(col("text"))
    open_from_quoted = _ends_inside_quotes(concat(lit('"'), "text"))
    lines = lines.withColumns(
        {
            "sets": when(
                open_from_unquoted == open_from_quoted, open_from_unquoted.cast("int")
            ),
            "flips": (open_from_unquoted & ~open_from_quoted).cast("int"),
        }
    )
    split_window = Window.partitionBy(*_SPLIT_KEY).orderBy("sequence")
    is_continuation = coalesce(lag("quoted").over(split_window), "starts_quoted") == 1
    fragments = (
        lines.join(_compute_split_quote_states(lines), list(_SPLIT_KEY))
        .withColumn("quoted", _quote_state_after(split_window, col("starts_quoted")))
        .withColumn("continues", is_continuation)
    )
    fragments = _merge_continuations(fragments, _SPLIT_KEY)
    is_complete = ~col("continues") & (col("quoted") == 0)
    return fragments.filter(is_complete).unionByName(
        _merge_continuations(fragments.filter(~is_complete), ["part"])
    )


def _compute_split_quote_states(lines: DataFrame) -> DataFrame:
    """Determine whether each split starts inside a quoted field (``starts_quoted``)."""
    sequence = col("sequence")
    reset_position = when(col("sets").isNotNull(), sequence)
    flips_after_reset = size(
        F.filter("flipping", lambda position: position > col("last_setting"))
    )
    file_window = Window.partitionBy("part").orderBy("split")
    states = stage(
        lines.groupBy(*_SPLIT_KEY)
        .agg(
            max_by("sets", reset_position).alias("sets"),
            F.max(reset_position).alias("last_setting"),
            collect_list(when(col("flips") == 1, sequence)).alias("flipping"),
        )
        .withColumns(
            {"sets": col("sets") + flips_after_reset, "flips": size("flipping")}
        )
        .select(*_SPLIT_KEY, _quote_state_after(file_window, lit(0)).alias("quoted"))
        .withColumn("starts_quoted", lag("quoted", default=0).over(file_window))
        .withColumn("is_last", lead("split").over(file_window).isNull()),
        "csv-splits",
    )
    if unclosed_split := states.filter(col("is_last") & (col("quoted") == 1)).first():
        raise DeliveryError(
            f"{unclosed_split.part}: the file ends within a quoted field"
        )
    return states.select(*_SPLIT_KEY, "starts_quoted")


def _quote_state_after(window: WindowSpec, initial_state: Column) -> Column:
    """Return 1 if a row ends inside quotes: the last ``sets`` value, toggled by later ``flips``."""
    flip_count = F.sum("flips").over(so_far(window))
    base_state = F.last(col("sets") - flip_count, ignorenulls=True).over(so_far(window))
    return pmod(coalesce(base_state, initial_state) + flip_count, lit(2))


def _merge_continuations(
    fragments: DataFrame, partition_cols: Sequence[str]
) -> DataFrame:
    """Concatenate each fragment flagged as ``continues`` onto the preceding fragment."""
    running_window = so_far(
        Window.partitionBy(*partition_cols).orderBy("split", "sequence")
    )
    fragment = struct("split", "sequence", "continues", "quoted", "text")
    first = element_at("pieces", 1)
    last = element_at("pieces", -1)
    return (
        fragments.withColumn("record", count_if(~col("continues")).over(running_window))
        .groupBy(*partition_cols, "record")
        .agg(sort_array(collect_list(fragment)).alias("pieces"))
        .select(
            "part",
            *(first[name].alias(name) for name in ("split", "sequence", "continues")),
            last["quoted"].alias("quoted"),
            array_join("pieces.text", "\n").alias("text"),
        )
    )
