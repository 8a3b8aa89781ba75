"""Language identification using error-correcting output codes (ECOC).

Each language is assigned a codeword, and each bit is predicted by a logistic classifier over
hashed character n-grams. A text is assigned the language whose codeword is closest to the
classifier outputs, which tolerates a few bit errors. Distance is the per-bit logistic loss,
weighted by that bit's reliability for the language (Escalera, Pujol and Radeva, 2010).
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termwatch.llm.arrays import Batches, to_string_list, chunk_by_text_bytes
from termwatch.llm.documents import expand_struct
from termwatch.llm.words import characters_that, to_code_points

UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 4
_HASH_BUCKET_BITS = 17
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_PASSAGE_LETTERS = 100
_LETTERS_PER_CHUNK = 1 << 14
_CHUNK_BYTES = 1 << 20

# Above this many languages, an exhaustive code (one bit per binary split) would be too long.
_MAX_EXHAUSTIVE_CODE_LANGUAGES = 6
_MAX_LANGUAGES = 10_000

_EPOCHS = 3
_PASSAGES_PER_STEP = 128
_LEARNING_RATE = 0.3


@dataclass(frozen=True)
class LanguageModel:
    """Trained per-bit classifiers and their output code.

    Attributes:
        codewords: Code matrix of +1/-1 values, indexed by language and bit.
        reliability: Training accuracy of each bit, normalized to sum to 1 per language.
        weights: Classifier weights, indexed by n-gram hash bucket and bit.
    """

    languages: Sequence[str]
    codewords: np.ndarray
    reliability: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(cls, labeled_df: DataFrame, max_passages: int = 20_000) -> LanguageModel:
        """Train on ``text`` and ``lang``, ignoring rows where either is missing.

        Uses at most ``max_passages`` short passages, roughly balanced by language and sampled
        from throughout each text by content hash. Each classifier trains in its own Spark task.
        """
        passages = _sample_passages(labeled_df, max_passages).toArrow()
        languages, labels = np.unique(passages["lang"].to_pylist(), return_inverse=True)
        codewords = build_output_code(len(languages))
        n_bits = codewords.shape[1]
        weights = np.zeros((1 << _HASH_BUCKET_BITS, n_bits), np.float32)
        texts = to_string_list(passages["text"])
        if n_bits:
            spark = labeled_df.sparkSession
            training = spark.sparkContext.broadcast((texts, codewords[labels]))
            bits_df = spark.range(n_bits, numPartitions=n_bits)
            weights_df = bits_df.mapInArrow(
                partial(_fit_bit_classifiers, training), "id long, weights array<float>"
            )
            for bit, bit_weights in zip(*weights_df.toArrow().columns):
                weights[:, bit.as_py()] = bit_weights.values.to_numpy()
            training.unpersist()

        n_correct = np.ones(codewords.shape)
        np.add.at(
            n_correct,
            labels,
            _compute_margins(texts, weights)[0] * codewords[labels] > 0,
        )
        return cls(
            languages.tolist(),
            codewords,
            n_correct / n_correct.sum(axis=1, keepdims=True),
            weights,
        )

    def identify(
        self, documents_df: DataFrame, min_score_gap: float = 0.1
    ) -> DataFrame:
        """Add ``lang_pred``, ``score`` (0 to 1) and ``is_ambiguous``, based on the full text.

        A prediction is ambiguous if the top two scores differ by less than ``min_score_gap``.
        Ties are broken alphabetically. Null texts and texts without letters get ``und`` with score
        0, as do all texts if the model had no training data. All rows and other columns are
        preserved, including duplicates and rows without an id.
        """
        return expand_struct(
            documents_df, self._prediction(documents_df.sparkSession, min_score_gap)
        )

    def keep_identified(
        self, documents_df: DataFrame, min_score_gap: float = 0.1
    ) -> DataFrame:
        """Filter out rows whose language is undetermined or ambiguous, without adding columns.

        If the model has no languages, only texts without letters are dropped.
        """
        if not self.languages:
            return documents_df.filter(F.col("text").rlike(r"\p{L}"))
        prediction = self._prediction(documents_df.sparkSession, min_score_gap)
        return documents_df.filter(
            (prediction["score"] > 0) & ~prediction["is_ambiguous"]
        )

    def _prediction(self, spark: SparkSession, min_score_gap: float) -> Column:
        class_names = np.array([*self.languages, UNDETERMINED])
        codewords = self.codewords
        reliability = self.reliability
        broadcast_weights = spark.sparkContext.broadcast(self.weights)

        def predict_chunk(texts: pa.Array) -> pa.Array:
            margins, has_letters = _compute_margins(
                to_string_list(texts), broadcast_weights.value
            )
            # Pad with two zero columns so a best and second-best score always exist.
            scores = np.pad(decode(margins, codewords, reliability), ((0, 0), (0, 2)))
            scores *= has_letters[:, None]
            second_best, best = np.sort(scores, axis=1)[:, -2:].T
            class_indices = np.where(best > 0, scores.argmax(axis=1), len(codewords))
            return pa.StructArray.from_arrays(
                [
                    class_names[class_indices],
                    best,
                    (best > 0) & (best - second_best < min_score_gap),
                ],
                ["lang_pred", "score", "is_ambiguous"],
            )

        @F.arrow_udf("lang_pred string, score double, is_ambiguous boolean")
        def predict_language(texts: pa.Array) -> pa.Array:
            chunks = chunk_by_text_bytes(texts, _CHUNK_BYTES)
            return pa.concat_arrays(
                [predict_chunk(texts[start:stop]) for start, stop in chunks]
            )

        return predict_language("text")


def build_output_code(n_languages: int) -> np.ndarray:
    """Build a +1/-1 code matrix with one well-separated row per language.

    Uses an exhaustive code for a small number of languages. Otherwise, picks the best of 100
    seeded random codes with 10 log2(n) balanced bits (Allwein, Schapire and Singer, 2000).
    """
    if n_languages < 2:
        return np.ones((n_languages, 0), np.int64)
    if n_languages <= _MAX_EXHAUSTIVE_CODE_LANGUAGES:
        return np.array(
            [(1, *rest) for rest in product((1, -1), repeat=n_languages - 1)][1:]
        ).T
    rng = np.random.default_rng(0)
    balanced_code = np.tile(
        np.resize([1, -1], (n_languages, 1)), math.ceil(10 * math.log2(n_languages))
    )
    candidates = (rng.permuted(balanced_code, axis=0) for _ in range(100))
    return min(
        candidates,
        key=lambda code: (code @ code.T)[np.triu_indices(n_languages, 1)].max(),
    )


def decode(
    margins: np.ndarray, codewords: np.ndarray, reliability: np.ndarray
) -> np.ndarray:
    """Return per-language scores for each text, as a softmax over negative codeword losses."""
    loss_if_one = np.logaddexp(0, -margins)
    loss_if_zero = np.logaddexp(0, margins)
    distances = loss_if_one @ (reliability * (codewords > 0)).T
    distances += loss_if_zero @ (reliability * (codewords < 0)).T
    distances -= distances.min(axis=1, keepdims=True, initial=np.inf)
    likelihoods = np.exp(-distances * codewords.shape[1])
    return likelihoods / likelihoods.sum(axis=1, keepdims=True)


def _sample_passages(labeled_df: DataFrame, limit: int) -> DataFrame:
    """Sample distinct passages, stratified by language and ordered by content hash."""
    labeled_df = labeled_df.select("lang", "text").filter(F.col("lang").isNotNull())
    lang_counts = labeled_df.groupBy("lang").count().take(_MAX_LANGUAGES + 1)
    if len(lang_counts) > _MAX_LANGUAGES:
        raise ValueError(
            f"lang has over {_MAX_LANGUAGES} values, more than there are languages"
        )
    if not lang_counts:
        return labeled_df

    def hash_to_fraction(*cols: Column | str) -> Column:
        return F.pmod(F.xxhash64(*cols), F.lit(1 << 30)) / (1 << 30)

    sampling_rates = (
        F.lit(value)
        for lang, n in lang_counts
        for value in (lang, limit / len(lang_counts) / n)
    )
    n_samples = F.floor(
        F.create_map(*sampling_rates)[F.col("lang")] + hash_to_fraction("text")
    )
    n_offsets = F.greatest(F.length("text") - _PASSAGE_LETTERS, F.lit(0)) + 1
    start = (
        F.floor(
            (F.col("draw") + hash_to_fraction("text", "draw"))
            / F.col("draws")
            * n_offsets
        )
        + 1
    )
    return (
        labeled_df.withColumn(
            "draws", F.least(n_samples, F.ceil(F.length("text") / _PASSAGE_LETTERS))
        )
        .filter(F.col("text").isNotNull() & (F.col("draws") > 0))
        .withColumn("draw", F.explode(F.sequence(F.lit(0), F.col("draws") - 1)))
        .select("lang", F.substring("text", start, _PASSAGE_LETTERS).alias("text"))
        .distinct()
        .orderBy(F.xxhash64("text"), "lang")
        .limit(limit)
    )


def _normalize_letters(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercase letter code points, with spaces around words, and each text's offsets.

    Each text is zero-padded so that no n-gram spans two texts.
    """
    padding = _MAX_NGRAM_LENGTH - 1
    code_points, offsets = to_code_points(
        [f" {text.lower()} " for text in texts], "\0" * padding
    )
    is_letter = characters_that(np.char.isalpha, code_points)
    code_points = np.where(is_letter, code_points, np.uint32(ord(" ")))
    code_points[(offsets[1:, None] - np.arange(1, padding + 1)).ravel()] = 0
    keep_indices = np.flatnonzero(
        (code_points != ord(" ")) | (np.roll(code_points, 1) != ord(" "))
    )
    return code_points[keep_indices], np.searchsorted(keep_indices, offsets)


def _hash_ngrams(letters: np.ndarray) -> Iterator[np.ndarray]:
    """For each n, yield the n-gram hash bucket at every position. Padding maps to bucket 0."""
    padded = np.pad(letters, (0, _MAX_NGRAM_LENGTH - 1))
    hashes, in_text = np.uint32(1), letters > 0
    for offset in range(_MAX_NGRAM_LENGTH):
        hashes = (
            hashes ^ hashes >> np.uint32(15) ^ padded[offset:][: len(letters)]
        ) * _HASH_MULTIPLIER
        yield (hashes >> np.uint32(32 - _HASH_BUCKET_BITS)) * in_text


def _compute_length_scale(offsets: np.ndarray) -> np.ndarray:
    """Return each text's length normalization factor. Confidence saturates at passage length."""
    lengths = np.diff(offsets) - (_MAX_NGRAM_LENGTH - 1)
    return np.sqrt(np.minimum(lengths, _PASSAGE_LETTERS)) / lengths


def _compute_margins(
    texts: Sequence[str], weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each classifier's log-odds per text, and a mask of the texts that contain letters."""
    letters, offsets = _normalize_letters(texts)
    sums = np.zeros((len(texts), weights.shape[1]))
    for start in range(0, len(letters), _LETTERS_PER_CHUNK):
        stop = min(start + _LETTERS_PER_CHUNK, len(letters))
        ngram_buckets = _hash_ngrams(letters[start : stop + _MAX_NGRAM_LENGTH - 1])
        position_weights = sum(
            weights.take(buckets[: stop - start], axis=0) for buckets in ngram_buckets
        )
        start_row = np.searchsorted(offsets, start, side="right") - 1
        stop_row = np.searchsorted(offsets, stop)
        chunk_offsets = np.maximum(offsets[start_row:stop_row] - start, 0)
        sums[start_row:stop_row] += np.add.reduceat(
            position_weights, chunk_offsets, axis=0, dtype=np.float64
        )
    return (
        sums * _compute_length_scale(offsets)[:, None],
        np.diff(offsets) > _MAX_NGRAM_LENGTH,
    )


def _fit_bit_classifiers(training: Broadcast, batches: Batches) -> Batches:
    """Train one logistic classifier per bit with AdaGrad, processing passages in input order."""
    texts, targets = training.value
    minibatches = []
    for start in range(0, len(texts), _PASSAGES_PER_STEP):
        letters, offsets = _normalize_letters(texts[start : start + _PASSAGES_PER_STEP])
        minibatches.append((start, np.stack(list(_hash_ngrams(letters))), offsets))

    for bit in (bit for batch in batches for bit in batch["id"].to_pylist()):
        weights = np.zeros(1 << _HASH_BUCKET_BITS)
        squared_grad_sum = np.full(1 << _HASH_BUCKET_BITS, 0.1)
        for start, buckets, offsets in minibatches * _EPOCHS:
            scale = _compute_length_scale(offsets)
            labels = targets[start : start + _PASSAGES_PER_STEP, bit]
            margins = (
                np.add.reduceat(weights.take(buckets).sum(axis=0), offsets[:-1]) * scale
            )
            errors = np.repeat(
                (labels - np.tanh(margins / 2)) / 2 * scale, np.diff(offsets)
            )
            gradient = np.bincount(
                buckets.ravel(), np.tile(errors, len(buckets)), len(weights)
            )
            squared_grad_sum += gradient**2
            weights += _LEARNING_RATE * gradient / np.sqrt(squared_grad_sum)
            weights[0] = 0
        yield pa.record_batch({"id": [bit], "weights": [weights.astype(np.float32)]})
