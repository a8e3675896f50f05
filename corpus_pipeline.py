"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables,
and processes the full output of the previous stage. All but the last preserve the input columns.
The first stage drops rows with null or empty text, and the second drops duplicate rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from stockflow.llm.decontamination import drop_contaminated
from stockflow.llm.documents import read_corpus_table, vocabulary_file
from stockflow.llm.encoder import Encoder
from stockflow.llm.language_id import filter_by_language, train_language_model
from stockflow.llm.lattice import Vocabulary
from stockflow.llm.packing import pack_documents
from stockflow.llm.queries import LANGUAGE_VOCABULARY, PACKING_TOKENIZER, with_checksums
from stockflow.llm.secret_scan import redact_secrets
from stockflow.llm.simhash import drop_near_duplicates
from stockflow.sources.workspace import discarding_stages, new_temp_path


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the ``lang`` labels and keep confidently classified rows."""
    vocabulary = Vocabulary.from_ranks(vocabulary_file(LANGUAGE_VOCABULARY))
    return filter_by_language(docs, train_language_model(docs, vocabulary))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping the smallest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute ``n_chars``."""
    return redact_secrets(docs).withColumn("n_chars", length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack the documents, returning one row per chunk with its token ids."""
    return with_checksums(
        pack_documents(docs, Encoder(vocabulary_file(PACKING_TOKENIZER)))
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each as Parquet under a new ``output_dir``."""
    output_dir = output_dir or new_temp_path(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for stage_name, transform in STAGES:
        with discarding_stages():
            transform(spark, docs, sf_dir).write.parquet(f"{output_dir}/{stage_name}")
        docs = spark.read.parquet(f"{output_dir}/{stage_name}")
    return docs
