"""Reports over a directory containing the ``documents``, ``pages`` and ``benchmark`` tables.

Vocabulary files are loaded from ``tokenizer_dir``, which defaults to ``TOKENIZER_DIR``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lower,
    lpad,
    sha1,
    sha2,
    size,
    transform,
    when,
)

from stockflow.llm import warc
from stockflow.llm.decontamination import find_contamination
from stockflow.llm.documents import read_corpus_table, vocabulary_file
from stockflow.llm.encoder import Encoder
from stockflow.llm.html_extraction import extract_main_text
from stockflow.llm.language_id import identify_languages, train_language_model
from stockflow.llm.lattice import Vocabulary
from stockflow.llm.licenses import MENTION, scan_licenses
from stockflow.llm.packing import pack_documents
from stockflow.llm.secret_scan import find_secrets
from stockflow.llm.simhash import near_duplicate_groups
from stockflow.llm.token_counts import count_tokens
from stockflow.sources.workspace import new_temp_path, stage

COUNTING_TOKENIZER = "byte_bpe_50k.json"
PACKING_TOKENIZER = "word_bpe_49k.json"
LANGUAGE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
BASE_SECRET_KINDS = ("assign", "access", "hex")


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels, terms and base (mention) phrase positions."""

    def format_labels(findings: Column) -> Column:
        return array_join(array_sort(array_distinct(findings.label)), ",")

    mentions = F.filter("findings", lambda finding: finding.kind == MENTION)
    return scan_licenses(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        size(mentions).cast("long").alias("n_base"),
        array_min(mentions.word).alias("first_word"),
        array_max(mentions.word).alias("last_word"),
        format_labels(mentions).alias("base_labels"),
        format_labels(col("findings")).alias("labels"),
        "score",
        "terms",
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every (document, benchmark item) pair where the item has leaked into the document."""
    docs, benchmark_df = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark_df)


def packing_plan(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the placement of each document piece in 4,096-token sequences."""
    encoder = Encoder(vocabulary_file(PACKING_TOKENIZER, tokenizer_dir))
    pieces_df = pack_documents(read_corpus_table(spark, data_dir, "documents"), encoder)
    return with_checksums(pieces_df).drop("ids")


def with_checksums(pieces_df: DataFrame) -> DataFrame:
    """Add a CRC-32 of each piece's token ids so that data loaders can verify what they read."""
    checksum = crc32("ids").alias("ids_crc32")
    placement_cols = ["doc_tokens", "sequence_id", "offset", "cost"]
    return pieces_df.select(
        "doc_id", "start", "length", checksum, *placement_cols, "ids"
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest for the base kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(entries, ",")

    return find_secrets(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_SECRET_KINDS
        ),
        sha2(format_spans(filter_spans(*BASE_SECRET_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    texts_df = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return texts_df.withColumn("n_chars", length("text").cast("long"))


def archive_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC, read them back and report each record's payload size and digest."""
    output_dir = output_dir or new_temp_path(spark, "archives")
    warc.write_archives(read_corpus_table(spark, data_dir, "pages"), output_dir)
    payload_stats = {"size": length("payload").cast("long"), "sha1": sha1("payload")}
    records_df = warc.read_archives(spark, output_dir).withColumns(payload_stats)
    response_id = coalesce("refers_to", "record_id").alias("response")
    records_df = stage(
        records_df.select("page_id", "record_type", response_id, *payload_stats),
        "records",
    )
    responses_df = records_df.filter(col("record_type") == warc.RESPONSE).select(
        "response", col("page_id").alias("original"), *payload_stats
    )
    resolved_df = records_df.drop(*payload_stats).join(responses_df, "response", "left")
    return resolved_df.select(
        "page_id",
        col("size").alias("payload_bytes"),
        warc.sha1_to_base32("sha1").alias("payload_digest"),
        "record_type",
        when(col("record_type") == warc.REVISIT, col("original")).alias("refers_to"),
    )


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups_df = near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups_df.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def token_report(
    spark: SparkSession,
    data_dir: str,
    limit: int = 1024,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Return each document's byte and token counts, flagging those over ``limit`` tokens."""
    encoder = Encoder(vocabulary_file(COUNTING_TOKENIZER, tokenizer_dir))
    counts_df = count_tokens(read_corpus_table(spark, data_dir, "documents"), encoder)
    return counts_df.withColumn("over_limit", col("n_tokens") > limit)


def language_report(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Predict each document's language, excluding the 25% ``held_out`` split from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    vocabulary = Vocabulary.from_ranks(
        vocabulary_file(LANGUAGE_VOCABULARY, tokenizer_dir)
    )
    predictions_df = identify_languages(
        docs, train_language_model(docs.filter(~is_held_out), vocabulary)
    )
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )
