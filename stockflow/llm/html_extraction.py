"""Main text extraction from web pages using per-host wrapper induction.

Every page is aligned with a seed page from its host. Blocks whose text almost always matches the
seed's belong to the template. Among the varying blocks, the one where non-link text is concentrated
is the content slot, which also excludes rotating ads and teasers. A host's pages never need to be
in the same partition, and wrappers are induced from serialized page structures, so induction does
not shuffle any HTML.
"""

from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    floor,
    greatest,
    lit,
    log,
    lower,
    map_from_arrays,
    max_by,
    min_by,
    octet_length,
    regexp_extract,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from stockflow.llm.arrays import map_texts
from stockflow.llm.documents import sanitize_text
from stockflow.llm.templates import (
    Template,
    outline,
    parse_without_boilerplate,
    serialize_tree,
    deserialize_tree,
)
from stockflow.sources.workspace import stage

TEMPLATE_CACHE_SIZE = 256
PAGES_PER_BATCH = 1000

_EVIDENCE_SCHEMA = pa.schema(
    dict.fromkeys(("host", "block", "pages", "same", "varying"), pa.int64())
)


def extract_main_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` of each row, with blocks joined by spaces.

    ``wrappers`` is the output of :func:`induce_wrappers` and is induced from ``pages`` by default.
    If a page is the only one on its host, or its URL is null or has no host, extraction relies on
    the page's own markup and text. Null or empty HTML produces empty text. Duplicate rows and null
    ids are preserved, and empty input produces empty output.
    """
    wrappers = induce_wrappers(pages) if wrappers is None else wrappers
    return (
        pages.select(
            "page_id",
            "url",
            _host_hash().alias("host"),
            sanitize_text("html").alias("html"),
        )
        .join(wrappers, "host", "left")
        .fillna({"seed": serialize_tree(parse_without_boilerplate(""))})
        .mapInArrow(
            _extract_text_batches,
            pages.select("page_id", "url", lit("").alias("text")).schema,
        )
    )


def induce_wrappers(
    pages: DataFrame, min_agreement: float = 0.75, min_pages: int = 2
) -> DataFrame:
    """Learn a wrapper for each ``host`` hash.

    A wrapper has the ``seed`` page, its ``constant`` blocks and the amount of ``varying`` non-link
    text per block. A block is constant if it matches the seed's text on at least ``min_agreement``
    of the host's other pages, and on at least ``min_pages`` pages. The seed is selected by hash
    from the host's most common page size bucket.
    """
    structures = stage(page_structures(pages), "page-shapes")
    seeds = stage(
        structures.groupBy("host", "size")
        .agg(count("*").alias("pages"), min_by("shape", "draw").alias("shape"))
        .groupBy("host")
        .agg(max_by("shape", struct("pages", "size")).alias("shape"))
        .select("host", map_texts("shape", _build_outlines, "string").alias("seed")),
        "seed-pages",
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("pages", "same", "varying")]
    min_matches = greatest(col("witnesses") * min_agreement, lit(min_pages))
    host_stats = (
        structures.join(seeds, "host")
        .mapInArrow(_gather_evidence, from_arrow_schema(_EVIDENCE_SCHEMA))
        .groupBy("host", "block")
        .agg(*sum_exprs)
        .groupBy("host")
        .agg(
            F.max("pages").alias("witnesses"),
            collect_list(struct("block", "same", "varying")).alias("blocks"),
        )
        .select(
            "host",
            F.filter("blocks", lambda block: block.same >= min_matches).block.alias(
                "constant"
            ),
            map_from_arrays("blocks.block", "blocks.varying").alias("varying"),
        )
    )
    return stage(seeds.join(host_stats, "host", "left"), "wrappers")


def page_structures(pages: DataFrame) -> DataFrame:
    """Return ``host``, ``size`` bucket, sampling hash ``draw`` and serialized ``shape`` per page.

    Pages without a host or without HTML are dropped.
    """
    pages_with_host = pages.select(
        _host_hash().alias("host"), sanitize_text("html").alias("html")
    )
    return pages_with_host.where(col("host").isNotNull() & (col("html") != "")).select(
        "host",
        floor(log(4.0, octet_length("html"))).alias("size"),
        xxhash64("html").alias("draw"),
        map_texts("html", _serialize_pages, "string").alias("shape"),
    )


def _host_hash() -> Column:
    hostname = regexp_extract(
        "url", r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1
    )
    return when(hostname != "", xxhash64(lower(hostname)))


def _serialize_pages(pages: pa.Array) -> pa.Array:
    return pa.array(
        [serialize_tree(parse_without_boilerplate(html)) for html in pages.to_pylist()],
        pa.string(),
    )


def _build_outlines(shapes: pa.Array) -> pa.Array:
    return pa.array(map(outline, shapes.to_pylist()), pa.string())


def _gather_evidence(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    get_template = lru_cache(TEMPLATE_CACHE_SIZE)(Template)
    for pages in _split_batches(batches):
        rows = [
            (page["host"], block, 1, int(matches_seed), varying_chars)
            for page in pages.to_pylist()
            for block, matches_seed, varying_chars in get_template(
                page["seed"]
            ).evidence(deserialize_tree(page["shape"]))
        ]
        if rows:
            yield pa.record_batch(list(zip(*rows)), _EVIDENCE_SCHEMA)


def _extract_text_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    wrapper_cache = {}
    for pages in _split_batches(batches):
        texts = []
        for row_index, host in enumerate(pages["host"].to_pylist()):
            if host not in wrapper_cache:
                if len(wrapper_cache) == TEMPLATE_CACHE_SIZE:
                    wrapper_cache.clear()
                template = Template(pages["seed"][row_index].as_py())
                content_slot = template.slot(
                    dict(pages["varying"][row_index].as_py() or ())
                )
                wrapper_cache[host] = (
                    template,
                    set(pages["constant"][row_index].as_py() or ()),
                    content_slot,
                )
            template, constant_blocks, content_slot = wrapper_cache[host]
            page = parse_without_boilerplate(pages["html"][row_index].as_py())
            texts.append(template.extract(page, constant_blocks, content_slot))
        yield pages.select(["page_id", "url"]).append_column(
            "text", pa.array(texts, pa.string())
        )


def _split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), PAGES_PER_BATCH):
            yield batch.slice(start, PAGES_PER_BATCH)
