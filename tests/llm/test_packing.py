"""Test that sequence packing preserves every document's token IDs with little padding."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from termwatch.llm import queries
from termwatch.llm.packing import (
    partition_by_differencing,
    pack_windows,
    pack_documents,
    explode_pieces,
)
from termwatch.llm.tokenizer import Vocabulary
from termwatch.sources.scratch import materialize
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    add_conflicting_columns,
    words,
)


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(queries.default_tokenizer_file())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids + [1]


def get_sequence_lengths(pieces):
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id] and piece.length > 0
        lengths[piece.sequence_id] += piece.length
    return list(lengths.values())


def test_differencing_matches_textbook_partitions():
    assert sorted(
        load for load, _ in partition_by_differencing([8, 7, 6, 5, 4], 2)
    ) == [14, 16]
    assert sorted(
        load for load, _ in partition_by_differencing([8, 7, 6, 5, 4], 3)
    ) == [8, 11, 11]


@pytest.mark.parametrize("count", [1, 2, 7, 30])
def test_sparse_partition_merge_matches_dense_merge(count):
    sizes = random.Random(count).sample(range(1, 10**9), 60)
    partitions = [[0] * (count - 1) + [size] for size in sizes]
    while len(partitions) > 1:
        partitions.sort(key=lambda loads: loads[-1] - loads[0])
        partitions.append(
            sorted(map(sum, zip(partitions.pop(), reversed(partitions.pop()))))
        )
    assert (
        sorted(load for load, _ in partition_by_differencing(sizes, count))
        == partitions[0]
    )


@settings(deadline=None)
@given(st.lists(st.integers(1, 300), max_size=30), st.integers(1, 100))
def test_every_token_is_packed_once_within_window_capacity(lengths, capacity):
    windows = pack_windows(lengths, capacity, 0.01)
    assert all(
        0 < sum(piece.length for piece in window) <= capacity for window in windows
    )
    packed_positions = [
        (doc, start + n)
        for w in windows
        for doc, start, length in w
        for n in range(length)
    ]
    assert sorted(packed_positions) == [
        (doc, n) for doc, length in enumerate(lengths) for n in range(length)
    ]


def test_documents_are_split_only_to_reduce_padding():
    assert len(pack_windows([1100] * 100, 2048, max_padding=0.5)) == 100
    assert len(pack_windows([1100] * 100, 2048, max_padding=0.01)) == 54
    assert sum(map(len, pack_windows([1000, 1048] * 50, 2048, max_padding=0))) == 100


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_match_reference_tokenizer(spark, file):
    path = os.path.join(os.environ["TOKENIZER_DIR"], file)
    vocabulary = Vocabulary.load(spark, path)
    tokenizer = Tokenizer.from_file(path)
    code_points = [*range(0x3100), *range(0x4E00, 0xD800, 97), *range(0xFE00, 0x10000)]
    texts = [
        f"a{c}'s {c}1{c}  {c}.{c}\n"
        for c in map(chr, [*code_points, *range(0x1F300, 0x1FB00)])
    ]
    texts += ["", "it's  so \n\n far", "x<|endoftext|>y", " " * 5000, "ab" * 5000]
    rng = random.Random(0)
    edge_case_chars = [*"   \n\t'sa1.é\x1c\x85\xa0", chr(0x2003), chr(0x3000)]
    texts += [
        "".join(rng.choices(edge_case_chars, k=rng.randint(1, 9)))
        for _ in range(20_000)
    ]
    for batch in (texts, ["alone"], []):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in batch
        ]
        assert [ids.tolist() for ids in vocabulary.encode(batch)] == expected


def test_edge_case_documents_round_trip(spark, ids_of, scattered):
    rng = random.Random(1)
    rows = [
        (n, words(rng, rng.randint(1, 90))) for n in range(60)
    ] + make_edge_case_rows(100)
    docs_df = add_conflicting_columns(make_documents_df(spark, rows))
    tokenizer_file = queries.default_tokenizer_file()
    sequences_df = materialize(
        pack_documents(docs_df, tokenizer_file, 1, 128, 0.02, 1500), "sequences"
    )
    for n_tokens, ids in sequences_df.select("n_tokens", "ids").collect():
        padding = [] if n_tokens in (1, 2, 4, 8, 16, 32, 64) else [1] * (128 - n_tokens)
        assert np.frombuffer(ids, "<u4")[n_tokens:].tolist() == padding
    pieces = explode_pieces(sequences_df).collect()
    assert max(get_sequence_lengths(pieces)) == 128

    actual = [
        (piece.doc_id, piece.start + n, token)
        for piece in pieces
        for n, token in enumerate(np.frombuffer(piece.ids, "<u4").tolist())
    ]
    rows_with_id = [(doc_id, text) for doc_id, text in rows if doc_id is not None]
    expected = [
        (doc_id, *token)
        for doc_id, text in rows_with_id
        for token in enumerate(ids_of(text))
    ]
    assert sorted(actual) == sorted(expected)


def test_sample_corpus_packs_with_little_padding(spark, sample_folder, ids_of):
    docs = (
        queries.read_table(spark, sample_folder, "documents")
        .select("doc_id", "text")
        .collect()
    )
    ids_by_doc = {doc_id: np.array(ids_of(text), "<u4") for doc_id, text in docs}
    pieces = queries.packed_pieces(spark, sample_folder).collect()
    for doc_id, start, length, checksum, doc_tokens, *_ in pieces:
        assert checksum == zlib.crc32(ids_by_doc[doc_id][start : start + length])
        assert doc_tokens == len(ids_by_doc[doc_id])
    lengths = get_sequence_lengths(pieces)
    assert (
        sum(lengths) == sum(map(len, ids_by_doc.values())) >= 0.99 * 2048 * len(lengths)
    )
