"""Encode text as token ids using a Hugging Face ``tokenizers`` vocabulary file."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import compress

import numpy as np
import tiktoken
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from termwatch.llm.arrays import build_binary_array, build_list_array, sizes_to_offsets

# Regex that the byte-level pre-tokenizer uses to split text before applying BPE merges.
_BYTE_LEVEL_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Latin, Greek and Cyrillic; common symbols; kana; basic ideographs; Hangul; variant forms; emoji.
# tiktoken and tokenizers may use different Unicode versions, but they agree on these code points.
_STABLE_UNICODE_RANGES = [
    (0x0000, 0x052F),
    (0x1E00, 0x2BFF),
    (0x3000, 0x30FF),
    (0x4E00, 0x9FA5),
    (0xAC00, 0xD7A3),
    (0xFE00, 0xFFFF),
    (0x1F300, 0x1FAFF),
]
_UNSUPPORTED_CHAR_PATTERN = re.compile(
    f"[^{''.join(f'{chr(a)}-{chr(b)}' for a, b in _STABLE_UNICODE_RANGES)}]"
)

# Lookup table of UTF-8 leading bytes that are guaranteed to start a non-whitespace character.
_IS_WORD_START_BYTE = ~np.isin(
    np.arange(256), [*range(ord(" ") + 1), 0xC2, 0xE1, 0xE2, 0xE3]
)

# On long runs with no word break, tiktoken takes quadratic time and its regex may fail.
_MAX_UNBROKEN_LENGTH = 512


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer that is loaded once and broadcast to the executors.

    A standard byte-level BPE vocabulary is also loaded into ``tiktoken``, which is much faster.
    This fast path is used only for texts where it is guaranteed to produce the same ids. All
    other texts fall back to ``tokenizers``.
    """

    encoders: Broadcast

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Vocabulary:
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        encoding = _build_tiktoken_encoding(json.loads(tokenizer.to_str()))
        # A byte-level vocabulary represents each byte of a token as one character.
        tokens = map(
            tokenizer.id_to_token, range(max(tokenizer.get_vocab().values()) + 1)
        )
        token_sizes = np.array([len(token or "") for token in tokens])
        return cls(spark.sparkContext.broadcast((tokenizer, encoding, token_sizes)))

    def encode(self, texts: Sequence[str]) -> list[np.ndarray]:
        """Return the token ids of each text, without adding special tokens."""
        tokenizer, encoding, token_sizes = self.encoders.value
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        fast_path_mask = [
            encoding is not None
            and _is_fast_path_eligible(text)
            and not any(token in text for token in added_tokens)
            for text in texts
        ]

        def encode_fallback(text: str) -> np.ndarray:
            (encoded,) = tokenizer.encode_batch_fast([text], add_special_tokens=False)
            return np.array(encoded.ids, np.uint32)

        fast_path_ids = _encode_by_word(
            list(compress(texts, fast_path_mask)), encoding, token_sizes
        )
        return [
            next(fast_path_ids) if eligible else encode_fallback(t)
            for t, eligible in zip(texts, fast_path_mask)
        ]


def _encode_by_word(
    texts: Sequence[str], encoding: tiktoken.Encoding, token_sizes: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the token ids of each text, encoding each distinct word only once.

    A word's leading space always starts a new token, so its ids do not depend on context. Only
    the prefix before the first such space is encoded separately for each text.
    """
    encode = partial(encoding.encode_to_numpy, disallowed_special=())
    utf8_texts = [text.encode() for text in texts]
    content = np.frombuffer(b"".join(utf8_texts), np.uint8)
    text_offsets = sizes_to_offsets([*map(len, utf8_texts)])
    spaces = np.flatnonzero(content[:-1] == ord(" "))
    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[spaces] = _IS_WORD_START_BYTE[content[spaces + 1]]
    is_boundary[text_offsets[1:] - 1] = False
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    segments = build_binary_array(content, boundaries)
    prefix_indices = np.searchsorted(boundaries, text_offsets)
    is_word = np.ones(len(segments), bool)
    is_word[prefix_indices[:-1]] = False

    words = segments.filter(is_word).dictionary_encode()
    distinct_words = words.dictionary.to_pylist()
    ids = encode(b"".join([*distinct_words, b" end"]).decode())
    id_offsets = np.searchsorted(
        sizes_to_offsets(token_sizes[ids]),
        sizes_to_offsets([*map(len, distinct_words)]),
    )
    encoded_words = build_list_array(ids, id_offsets).take(words.indices)
    suffix_offsets = np.asarray(encoded_words.offsets)[
        prefix_indices - np.arange(len(prefix_indices))
    ]
    encoded_suffixes = np.split(np.asarray(encoded_words.values), suffix_offsets[1:-1])
    for prefix, suffix_ids in zip(
        segments.take(prefix_indices[:-1]).to_pylist(), encoded_suffixes
    ):
        yield np.concatenate([encode(prefix.decode()), suffix_ids])


def _is_fast_path_eligible(text: str) -> bool:
    stops = range(_MAX_UNBROKEN_LENGTH, len(text), _MAX_UNBROKEN_LENGTH)
    has_breaks = all(
        len(text[stop - _MAX_UNBROKEN_LENGTH : stop].split(None, 1)) > 1
        for stop in stops
    )
    return bool(text) and has_breaks and not _UNSUPPORTED_CHAR_PATTERN.search(text)


def _build_tiktoken_encoding(config: dict) -> tiktoken.Encoding | None:
    """Build a ``tiktoken`` encoding if the vocabulary is byte-level BPE with ids in merge order."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    required_settings = {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "use_regex": True,
    }
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    if (
        model["type"] != "BPE"
        or config["normalizer"]
        or not required_settings.items() <= pre_tokenizer.items()
        or any(model[option] for option in unsupported_options)
    ):
        return None

    vocab = model["vocab"]
    merged_tokens = ["".join(pair) for pair in model["merges"]]
    char_to_byte = _build_char_to_byte_map()
    if (
        merged_tokens != sorted(set(merged_tokens), key=vocab.get)
        or not char_to_byte.keys() <= vocab.keys()
    ):
        return None
    ranks = {
        bytes(map(char_to_byte.get, token)): vocab[token]
        for token in [*char_to_byte, *merged_tokens]
    }
    return tiktoken.Encoding(
        "byte-level",
        pat_str=_BYTE_LEVEL_SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )


def _build_char_to_byte_map() -> dict[str, int]:
    """Map the byte-level BPE alphabet to bytes.

    Printable bytes other than space represent themselves. The rest use code points from U+0100 up.
    """
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and chr(byte) != " "
    ]
    remapped = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {
        chr(256 + n): b for n, b in enumerate(remapped)
    }
