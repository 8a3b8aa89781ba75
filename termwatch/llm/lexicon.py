"""Learn a lexicon of words and stems associated with toxicity from labeled text in any language."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termwatch.llm.arrays import (
    Batches,
    to_string_list,
    rebatch_by_text_size,
    offsets_to_segment_ids,
)

# A term's weight is its toxic vote fraction, rescaled so the base rate is 0 and all-toxic is 1.
MIN_WEIGHT = 0.3

# Additive smoothing: pseudo-counts at the base rate shrink the weights of rare terms.
_PRIOR_VOTES = 4
_MAX_VOTES = 3
_WORDS_PER_VOTE = 200
_VOTE_KEY = ["term", "fold", "toxic"]

_STEM_LENGTHS = range(3, 8)
# Longer words are truncated to this length to bound the size of the lexicon.
_MAX_TERM_LENGTH = 64
_CHUNK_BYTES = 2 << 20

_PUNCTUATION = string.punctuation + "«»‹›“”„‘’…–—¡¿"
_OBFUSCATION_PATTERN = "|".join(
    [r"\pL[0-9@$*#!%_.]|[0-9]\pL", *(3 * c for c in string.ascii_lowercase)]
)
# Map leetspeak digits and symbols back to letters, and remove separators inserted between letters.
_LEETSPEAK_TABLE = str.maketrans("013457@$!", "oieastasi", "*#%_.")
_REPEATED_CHAR_PATTERN = re.compile(r"(.)\1\1+")


class TokenizedTexts(NamedTuple):
    """A batch of tokenized texts, with each token dictionary-encoded as a vocabulary index.

    Attributes:
        written: Original form of each vocabulary entry.
        plain: Normalized form: lowercased, deobfuscated and stripped of surrounding punctuation.
        is_disguised: Whether the entry is obfuscated with digits, symbols or repeated letters.
    """

    entries: np.ndarray
    bounds: np.ndarray
    written: pa.Array
    plain: pa.Array
    is_disguised: np.ndarray

    @classmethod
    def of(cls, texts: list[str]) -> TokenizedTexts:
        token_lists = pc.utf8_split_whitespace(
            pc.utf8_trim_whitespace(pa.array(texts, pa.string()))
        )
        encoded = token_lists.flatten().dictionary_encode()
        trimmed = pc.utf8_trim(pc.utf8_lower(encoded.dictionary), _PUNCTUATION)
        is_obfuscated = pc.match_substring_regex(trimmed, _OBFUSCATION_PATTERN)
        deobfuscated = [
            _REPEATED_CHAR_PATTERN.sub(r"\1", word.translate(_LEETSPEAK_TABLE))
            for word in trimmed.filter(is_obfuscated).to_pylist()
        ]
        normalized = pc.replace_with_mask(
            trimmed, is_obfuscated, pa.array(deobfuscated, pa.string())
        )
        token_ids = np.asarray(encoded.indices)
        offsets = np.asarray(token_lists.offsets)
        return cls(
            token_ids,
            offsets,
            encoded.dictionary,
            normalized,
            np.asarray(is_obfuscated),
        )

    def terms(self) -> Iterator[tuple[int, pa.Array]]:
        """Yield ``(stem_length, terms)``: whole words as length 0, then prefixes of each length."""
        yield 0, pc.utf8_slice_codeunits(self.plain, 0, _MAX_TERM_LENGTH)
        for stem_length in _STEM_LENGTHS:
            yield stem_length, pc.utf8_slice_codeunits(self.plain, 0, stem_length)


def learn_lexicon(
    sample_df: DataFrame, base_rate: float, n_folds: int, max_terms: int
) -> pa.Table:
    """Return the highest-weighted terms from texts with ``toxic`` and ``fold`` columns.

    Each row has a stem length, term and weight, plus out-of-fold weights in ``without_0``,
    ``without_1``, etc. Training a classifier on the out-of-fold weights avoids target leakage:
    each text is scored by a lexicon fitted without it, just as new texts will be.
    """

    def smoothed_weight(condition: Column) -> Column:
        total_votes = F.sum(F.when(condition, F.col("votes")).otherwise(0))
        toxic_votes = F.sum(
            F.when(condition, F.col("votes") * F.col("toxic")).otherwise(0)
        )
        return (
            (toxic_votes - total_votes * base_rate)
            / (1 - base_rate)
            / (total_votes + _PRIOR_VOTES)
        )

    weight_cols = {"weight": smoothed_weight(F.lit(True))}
    weight_cols |= {
        f"without_{fold}": smoothed_weight(F.col("fold") != fold)
        for fold in range(n_folds)
    }
    return (
        sample_df.select("text", "fold", "toxic")
        .mapInArrow(
            _count_term_votes,
            "stem int, term string, fold int, toxic int, votes double",
        )
        .groupBy("stem", "term")
        .agg(*(column.alias(name) for name, column in weight_cols.items()))
        .filter(F.greatest(*weight_cols) >= MIN_WEIGHT)
        .orderBy(F.greatest(*weight_cols).desc(), "stem", "term")
        .limit(max_terms)
        .toArrow()
    )


def look_up_weights(
    tokens: TokenizedTexts, lexicon: pa.Table, weight_col: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's whole-word weight, and the maximum over the word and its stems."""
    weights = []
    for stem_length, terms in tokens.terms():
        lookup = lexicon.filter(pc.equal(lexicon["stem"], stem_length))
        weights.append(
            np.asarray(
                lookup[weight_col].take(pc.index_in(terms, lookup["term"])).fill_null(0)
            )
        )
    return weights[0][tokens.entries], np.max(weights, axis=0)[tokens.entries]


def _count_term_votes(batches: Batches) -> Batches:
    """Pre-aggregate votes (weighted document counts) by term, fold and label.

    A non-toxic text gives one vote to each distinct term. A toxic text weights its votes by term
    density, since one word in thousands is unlikely to be the reason for its label.
    """
    for batch in rebatch_by_text_size(batches, _CHUNK_BYTES):
        tokens = TokenizedTexts.of(to_string_list(batch["text"]))
        for stem_length, terms in tokens.terms():
            terms = terms.dictionary_encode()
            token_term_ids = np.asarray(terms.indices, np.int64)[tokens.entries]
            pair_keys, term_counts = np.unique(
                token_term_ids * len(batch) + offsets_to_segment_ids(tokens.bounds),
                return_counts=True,
            )
            term_ids, rows = np.divmod(pair_keys, len(batch))
            length_scale = np.minimum(_WORDS_PER_VOTE / np.diff(tokens.bounds)[rows], 1)
            # Round to multiples of 1/256 so floating-point sums are exact and order-independent.
            toxic_votes = (
                np.round(256 * np.minimum(term_counts * length_scale, _MAX_VOTES)) / 256
            )
            fold = batch["fold"].take(rows)
            toxic = batch["toxic"].take(rows)
            votes = (
                pa.table(
                    [term_ids, fold, toxic, np.where(toxic, toxic_votes, 1)],
                    [*_VOTE_KEY, "votes"],
                )
                .group_by(_VOTE_KEY, use_threads=False)
                .aggregate([("votes", "sum")])
            )
            yield from pa.table(
                {
                    "stem": np.full(len(votes), stem_length, np.int32),
                    "term": terms.dictionary.take(votes["term"]),
                    "fold": votes["fold"],
                    "toxic": votes["toxic"],
                    "votes": votes["votes_sum"],
                }
            ).to_batches()
