"""Dense text features for the toxicity classifier."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from termwatch.llm.arrays import offsets_to_segment_ids
from termwatch.llm.lexicon import MIN_WEIGHT, TokenizedTexts, look_up_weights
from termwatch.llm.words import characters_that, to_code_points

_STRONG_TERM_WEIGHT = 0.7

# Second-person pronouns and possessives in English, German, French and Spanish.
_SECOND_PERSON_PRONOUNS = """
    you your yours yourself yourselves you're u ur
    du dich dir dein deine deinen deiner euch euer eure
    tu te toi ton ta tes vous votre vos
    tú ti tus tuyo tuya contigo usted ustedes vosotros
""".split()


def compute_text_features(
    texts: list[str], lexicon: pa.Table, weight_col: str
) -> dict[str, np.ndarray]:
    """Compute document-level features using the lexicon's ``weight_col``. Empty texts get zeros."""
    words = TokenizedTexts.of(texts)
    text_indices = offsets_to_segment_ids(words.bounds)
    word_count = np.maximum(np.diff(words.bounds), 1)

    def count_per_text(mask: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices[mask], minlength=len(texts))

    def rate_per_text(entry_mask: np.ndarray | pa.Array) -> np.ndarray:
        return count_per_text(np.asarray(entry_mask)[words.entries]) / word_count

    def max_per_text(positions: np.ndarray, values: np.ndarray) -> np.ndarray:
        max_values = np.zeros(len(texts))
        np.maximum.at(max_values, text_indices[positions], values)
        return max_values

    features = {}
    word_weights, stem_weights = look_up_weights(words, lexicon, weight_col)
    hits = np.flatnonzero(stem_weights >= MIN_WEIGHT)
    for kind, weights in (("word", word_weights), ("stem", stem_weights)):
        features[f"{kind}_peak"] = max_per_text(hits, weights[hits])
        features[f"strong_{kind}_density"] = (
            count_per_text(weights >= _STRONG_TERM_WEIGHT) / word_count
        )
        # Use the fourth power so that one high-confidence term outweighs many weak ones.
        evidence = np.bincount(
            text_indices[hits], np.maximum(weights[hits], 0) ** 4, len(texts)
        )
        features[f"{kind}_evidence"] = evidence
        features[f"{kind}_evidence_density"] = evidence / word_count
        features[f"{kind}_evidence_per_root"] = evidence / np.sqrt(word_count)

    is_second_person = np.asarray(
        pc.is_in(words.plain, pa.array(_SECOND_PERSON_PRONOUNS))
    )
    proximity = 1 / (
        1
        + _distances(
            hits, np.flatnonzero(is_second_person[words.entries]), text_indices
        )
    )
    features["second_person_rate"] = rate_per_text(is_second_person)
    features["second_person_proximity"] = max_per_text(
        hits, stem_weights[hits] * proximity
    )
    features["obfuscation_rate"] = rate_per_text(words.is_disguised)
    features["shouting_rate"] = rate_per_text(pc.utf8_is_upper(words.written))
    return features | _compute_character_rates(texts)


def _distances(
    positions: np.ndarray, targets: np.ndarray, text_indices: np.ndarray
) -> np.ndarray:
    """Return each position's distance in words to the nearest target in its text, or inf if none."""
    distances = np.full(len(positions), np.inf)
    if len(targets):
        next_indices = np.searchsorted(targets, positions)
        for neighbour in (next_indices - 1, next_indices):
            target = targets.take(neighbour, mode="clip")
            is_same_text = text_indices[target] == text_indices[positions]
            np.minimum(
                distances, np.abs(target - positions), out=distances, where=is_same_text
            )
    return distances


def _compute_character_rates(texts: list[str]) -> dict[str, np.ndarray]:
    code_points, offsets = to_code_points(texts, " ")

    def count_per_text(mask: np.ndarray) -> np.ndarray:
        return np.add.reduceat(mask, offsets[:-1], dtype=np.int64)

    letter_count = np.maximum(
        count_per_text(characters_that(np.char.isalpha, code_points)), 1
    )
    is_punctuation = characters_that(
        lambda chars: ~np.char.isalnum(chars) & ~np.char.isspace(chars), code_points
    )
    return {
        "capital_rate": count_per_text(characters_that(np.char.isupper, code_points))
        / letter_count,
        "punctuation_rate": count_per_text(is_punctuation) / np.diff(offsets),
        "exclamation_rate": count_per_text(code_points == ord("!")) / np.diff(offsets),
    }
