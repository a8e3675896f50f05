"""Language identification using unigram models over a shared subword vocabulary.

Each language has its own piece probabilities. A text's likelihood is summed over all possible
segmentations, so no language is penalized by a segmentation that favors another. The sum factorizes
over "words", the spans between boundaries that no piece crosses, and each word is scored once.
"""

from collections.abc import Collection, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    explode,
    length,
    lit,
    map_from_arrays,
    row_number,
    shiftrightunsigned,
    xxhash64,
)

from stockflow.llm.arrays import (
    WordCache,
    split_texts,
    map_texts,
    releasing_memory,
    slices_by_weight,
    to_byte_buffer,
)
from stockflow.llm.documents import unique_column_name
from stockflow.llm.lattice import Lattice, Vocabulary, blockwise_log_likelihood
from stockflow.sources.workspace import discarding_stages, stage

UNDETERMINED = "und"
MAX_LANGUAGES = 256
TRAINING_WORD_BYTES = 1024
MAX_LATTICE_CELLS = 1 << 19
BACKGROUND_WEIGHT = 0.05
PSEUDO_COUNT = 0.01
COUNT_SCALE = 1 << 20


@dataclass(frozen=True)
class LanguageModel:
    """Unigram models stored as ``log_probabilities``, one row per piece and column per language."""

    vocabulary: Vocabulary
    languages: tuple[str, ...]
    log_probabilities: np.ndarray
    log_priors: np.ndarray

    def predict(self, text: Column | str) -> Column:
        """Return the most likely ``lang_pred``, its posterior ``score`` and ``bits_per_byte``.

        Ties are broken alphabetically. Text that is null or has no letters gets ``und`` with score
        0 and null ``bits_per_byte``, as does all text if the model has no languages.
        """
        predict_batch = partial(self._predict, WordCache(self._word_scores))
        return map_texts(
            text, predict_batch, "lang_pred string, score double, bits_per_byte double"
        )

    def _predict(self, cache: WordCache, texts: pa.Array) -> pa.Array:
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        bits_per_byte = np.full(len(texts), np.nan)
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        if self.languages and has_letter.any():
            words = _words(self.vocabulary, texts.filter(has_letter))
            score_table, word_indices = cache.look_up(words.values)
            scores_by_lang = (
                score_table.flatten().to_numpy().reshape(-1, len(self.languages)).T
            )
            starts = words.offsets.to_numpy()[:-1]
            log_joint = np.array(
                [
                    np.add.reduceat(lang_scores[word_indices], starts)
                    for lang_scores in scores_by_lang
                ]
            )
            log_joint += self.log_priors[:, None]
            labels[has_letter] = np.array(self.languages, object)[
                log_joint.argmax(axis=0)
            ]
            scores[has_letter] = 1 / np.exp(log_joint - log_joint.max(axis=0)).sum(
                axis=0
            )
            lang_indices = np.repeat(
                log_joint.argmax(axis=0), words.value_lengths().to_numpy()
            )
            bits_per_byte[has_letter] = _bits_per_byte(
                words, scores_by_lang[lang_indices, word_indices]
            )
        metrics = (
            pa.array(values.round(6), from_pandas=True)
            for values in (scores, bits_per_byte)
        )
        columns = [pa.array(labels, pa.string()), *metrics]
        return pa.StructArray.from_arrays(
            columns, ["lang_pred", "score", "bits_per_byte"]
        )

    def _word_scores(self, words: pa.Array) -> pa.Array:
        num_languages = max(len(self.languages), 1)
        scores = np.zeros((len(words), num_languages))
        lengths = pc.binary_length(words).to_numpy()
        block_bytes = MAX_LATTICE_CELLS // num_languages
        for chunk in slices_by_weight(lengths, block_bytes):
            if lengths[chunk.start] > block_bytes:
                scores[chunk] = blockwise_log_likelihood(
                    self.vocabulary,
                    words[chunk.start].as_py(),
                    self.log_probabilities,
                    block_bytes,
                )
            else:
                lattice = Lattice(self.vocabulary, words[chunk])
                scores[chunk] = lattice.log_likelihoods(self.log_probabilities)
        return pa.FixedSizeListArray.from_arrays(scores.ravel(), num_languages)


@discarding_stages()
def train_language_model(
    labelled: DataFrame,
    vocabulary: Vocabulary,
    docs_per_language: int = 1000,
    passes: int = 3,
) -> LanguageModel:
    """Fit piece probabilities to the ``text`` and ``lang`` columns by expectation-maximization.

    Up to ``docs_per_language`` distinct texts per language are sampled by hash. Rows with no label
    or no letters are dropped, as are words longer than TRAINING_WORD_BYTES, such as padding. Raises
    ValueError for more than MAX_LANGUAGES labels, because the model is serialized to every task.
    """
    labelled = (
        labelled.select("lang", "text").dropna().where(col("text").rlike(r"\p{L}"))
    )
    distinct_counts = labelled.groupBy("lang").agg(approx_count_distinct("text"))
    doc_counts = dict(sorted(distinct_counts.take(MAX_LANGUAGES + 1)))
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages")
    sample = _sample_per_language(labelled, doc_counts, docs_per_language)
    word_counts = stage(_word_counts(vocabulary, sample), "training-words")
    languages = tuple(
        sorted(lang for (lang,) in word_counts.select("lang").distinct().collect())
    )
    shape = (len(vocabulary.pieces), len(languages))
    log_probabilities = np.full(shape, -np.log(shape[0]), np.float32)
    for _ in range(passes if languages else 0):
        e_step = partial(_expected_counts, vocabulary, languages, log_probabilities)
        partial_counts = word_counts.mapInArrow(e_step, "cell long, uses long")
        flat_indices, scaled_counts = (
            partial_counts.groupBy("cell").sum("uses").toArrow().columns
        )
        counts = np.zeros(shape)
        counts.flat[flat_indices.to_numpy()] = scaled_counts.to_numpy() / COUNT_SCALE
        log_probabilities = np.log(_smooth_counts(counts, vocabulary), dtype=np.float32)
    log_priors = np.log([doc_counts[lang] for lang in languages])
    return LanguageModel(vocabulary, languages, log_probabilities, log_priors)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id`` and the :meth:`LanguageModel.predict` fields per row, without a shuffle.

    Duplicate rows and null ids are preserved, and empty input produces empty output.
    """
    predictions = docs.select("doc_id", model.predict("text").alias("prediction"))
    return predictions.select("doc_id", "prediction.*")


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_score: float = 0.65,
    max_bits_per_byte: float = 5.0,
) -> DataFrame:
    """Keep rows confidently classified as one of ``languages``, by default any the model knows.

    Even gibberish or an unknown script has a most likely language, so the text must also compress
    well under that language's model. Rows with null text or no letters are dropped.
    """
    pred_col = unique_column_name(docs, "prediction")
    is_target_lang = col(pred_col).lang_pred.isin(
        list(model.languages if languages is None else languages)
    )
    is_confident = (col(pred_col).score >= min_score) & (
        col(pred_col).bits_per_byte <= max_bits_per_byte
    )
    return (
        docs.withColumn(pred_col, model.predict("text"))
        .where(is_target_lang & is_confident)
        .drop(pred_col)
    )


def _sample_per_language(
    labelled: DataFrame, doc_counts: dict[str, int], limit: int
) -> DataFrame:
    """Downsample each language to about twice ``limit`` during the scan, then cap at ``limit``."""
    fractions = map_from_arrays(
        lit(list(doc_counts)).cast("array<string>"),
        lit([2 * limit / count for count in doc_counts.values()]).cast("array<double>"),
    )
    sample_key = shiftrightunsigned(xxhash64("text"), 11) / 2**53
    return (
        labelled.where(sample_key < fractions[col("lang")])
        .distinct()
        .withColumn(
            "place",
            row_number().over(Window.partitionBy("lang").orderBy(sample_key, "text")),
        )
        .where(col("place") <= limit)
    )


def _word_counts(vocabulary: Vocabulary, sample: DataFrame) -> DataFrame:
    def split_words(texts: pa.Array) -> pa.Array:
        return _words(vocabulary, texts).cast(pa.list_(pa.binary()))

    return (
        sample.select(
            "lang", map_texts("text", split_words, "array<binary>").alias("words")
        )
        .select("lang", explode("words").alias("word"))
        .where(length("word") <= TRAINING_WORD_BYTES)
        .groupBy("lang", "word")
        .count()
    )


def _words(vocabulary: Vocabulary, texts: pa.Array) -> pa.LargeListArray:
    """Lowercase each text, prepend a space and split it at boundaries that no piece crosses."""
    space, separator = (pa.scalar(text, pa.large_string()) for text in (" ", ""))
    data, offsets = to_byte_buffer(
        pc.binary_join_element_wise(space, pc.utf8_lower(texts), separator)
    )
    data = np.maximum(data, ord(" "))
    return split_texts(data, offsets, vocabulary.seams(data))


def _bits_per_byte(texts: pa.LargeListArray, log_likelihoods: np.ndarray) -> np.ndarray:
    """Return each text's bits per byte, or NaN if there is nothing to score.

    Space-delimited tokens that contain a digit are excluded, since no language compresses numbers.
    """
    data, offsets = to_byte_buffer(texts.values)
    starts_with_space = data[offsets[:-1]] == ord(" ")
    is_digit_free = np.logical_and.reduceat(
        (data < ord("0")) | (data > ord("9")), offsets[:-1][starts_with_space]
    )
    is_included = is_digit_free[np.cumsum(starts_with_space) - 1]
    starts = texts.offsets.to_numpy()[:-1]
    byte_counts = np.add.reduceat(np.diff(offsets) * is_included, starts)
    bits = np.add.reduceat(log_likelihoods * is_included, starts) / -np.log(2)
    return bits / np.where(byte_counts > 0, byte_counts, np.nan)


@releasing_memory
def _expected_counts(
    vocabulary: Vocabulary,
    languages: tuple[str, ...],
    log_probabilities: np.ndarray,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's expected counts per piece and language.

    Counts are scaled to integers so that their sum does not depend on aggregation order.
    """
    counts = np.zeros(log_probabilities.shape)
    for batch in batches:
        for lang in batch["lang"].unique():
            lang_batch = batch.filter(pc.equal(batch["lang"], lang))
            lang_index = languages.index(lang.as_py())
            for chunk in slices_by_weight(
                pc.binary_length(lang_batch["word"]).to_numpy(), MAX_LATTICE_CELLS
            ):
                counts[:, lang_index] += Lattice(
                    vocabulary, lang_batch["word"][chunk]
                ).expected_counts(
                    log_probabilities[:, lang_index].copy(),
                    lang_batch["count"][chunk].to_numpy(),
                )
    scaled_counts = np.rint(counts.ravel() * COUNT_SCALE).astype(np.int64)
    flat_indices = np.flatnonzero(scaled_counts)
    yield pa.record_batch({"cell": flat_indices, "uses": scaled_counts[flat_indices]})


def _smooth_counts(counts: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    """Return piece probabilities interpolated with a background model pooled over all languages.

    Digits and punctuation get the same probability in every language, so they do not affect the
    predicted language.
    """
    background = counts.sum(axis=1, keepdims=True) + PSEUDO_COUNT
    background /= background.sum()
    has_letter = np.array(
        [not p.isascii() or p.lower() != p.upper() for p in vocabulary.pieces]
    )
    lang_probs = counts[has_letter] + background[has_letter]
    lang_probs *= background[has_letter].sum() / lang_probs.sum(axis=0)
    probabilities = np.repeat(background, counts.shape[1], axis=1)
    probabilities[has_letter] = (
        1 - BACKGROUND_WEIGHT
    ) * lang_probs + BACKGROUND_WEIGHT * background[has_letter]
    return probabilities
