"""Extract the main text of web pages with a tree-structured CRF over the DOM.

Each node has a binary content label, linked to its parent's by a potential based on its markup and
text. Message passing computes the probability that each text block is content. As a result, a
short paragraph inside an article is kept, while a long one inside a sidebar is dropped.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from difflib import SequenceMatcher

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termwatch.llm.arrays import Batches, to_string_list, chunk_by_text_bytes
from termwatch.llm.dom import Node, parse_page
from termwatch.llm.page_features import (
    FEATURE_PRIORS,
    compute_node_features,
    strip_markup_hints,
)
from termwatch.llm.tree_crf import UNKNOWN_LABEL, Forest

_EXAMPLE_SCHEMA = (
    "draw long, parents array<long>, features array<float>, labels array<long>"
)
_PRIOR_WEIGHTS = np.array(list(FEATURE_PRIORS.values()), float)
_PRIOR_PRECISION = 5.0
_TRAINING_STEPS = 40
_OVERSAMPLING_FACTOR = 20
_CHUNK_BYTES = 1 << 20


@dataclass(frozen=True)
class SamplingConfig:
    """Size limits for the training sample. Pages are sampled deterministically by content hash."""

    max_pages: int = 200
    max_page_bytes: int = 250_000

    def of(self, pages_df: DataFrame, is_usable: Column) -> DataFrame:
        """Sample distinct usable pages, prefiltering by hash to bound the rows shuffled."""
        sampling_modulus = max(
            pages_df.count() // (_OVERSAMPLING_FACTOR * self.max_pages), 1
        )
        return (
            pages_df.withColumn("draw", F.xxhash64(*pages_df.columns))
            .filter((F.col("draw") % sampling_modulus == 0) & is_usable)
            .filter(F.octet_length("html") <= self.max_page_bytes)
            .distinct()
            .orderBy("draw")
            .limit(self.max_pages)
        )


@dataclass(frozen=True)
class ContentModel:
    """Content extraction model with one row of parent-child potential weights per feature."""

    weights: np.ndarray

    @classmethod
    def fit(
        cls, labeled_df: DataFrame, sampling: SamplingConfig = SamplingConfig()
    ) -> ContentModel:
        """Train on pages with ``html`` and ``main_text`` (one line per content block).

        Each page is augmented with copies stripped of semantic tags and names, so the model
        generalizes to pages without them. Rows with nulls are ignored. If no training rows
        remain, the prior weights are used.
        """
        return cls._fit(
            sampling.of(
                labeled_df.select("html", "main_text"), F.isnotnull("main_text")
            )
        )

    @classmethod
    def fit_to_markup(
        cls, pages_df: DataFrame, sampling: SamplingConfig = SamplingConfig()
    ) -> ContentModel:
        """Train on weak labels derived from each page's ``article`` or ``main`` element."""

        @F.arrow_udf("string")
        def extract_article_text(html: pa.Array) -> pa.Array:
            trees = map(parse_page, to_string_list(html))
            texts = (
                _join_content_text(nodes, compute_node_features(nodes)["in_article"])
                or None
                for nodes in trees
            )
            return pa.array(texts, pa.string())

        sample_df = sampling.of(
            pages_df.select("html"), F.col("html").rlike(r"<(?i:article|main)[\s>]")
        )
        return cls._fit(sample_df.withColumn("main_text", extract_article_text("html")))

    @classmethod
    def _fit(cls, sample_df: DataFrame) -> ContentModel:
        examples = (
            sample_df.mapInArrow(_build_training_examples, _EXAMPLE_SCHEMA)
            .toArrow()
            .sort_by("draw")
        )
        if not examples:
            return cls(_PRIOR_WEIGHTS)
        features = [
            row.values.to_numpy().reshape(-1, len(FEATURE_PRIORS))
            for row in examples["features"]
        ]
        forest = Forest.of(features, examples["parents"].to_pylist())
        labels = examples["labels"].combine_chunks().flatten().to_numpy()
        return cls(
            forest.fit(labels, _PRIOR_WEIGHTS, _PRIOR_PRECISION, _TRAINING_STEPS)
        )

    def extract(self, pages_df: DataFrame, min_probability: float = 0.5) -> DataFrame:
        """Add a ``text`` column with the content blocks of the full ``html``, one per line.

        Blocks are in document order. Null pages and pages without content yield an empty string.
        All rows and columns are preserved, and no shuffle is required.
        """
        weights = self.weights

        @F.arrow_udf("string")
        def extract_main_text(html: pa.Array) -> pa.Array:
            texts = []
            for start, stop in chunk_by_text_bytes(html, _CHUNK_BYTES):
                trees = [parse_page(page) for page in to_string_list(html[start:stop])]
                forest = Forest.of(
                    [*map(_build_feature_matrix, trees)],
                    [*map(_get_parent_indices, trees)],
                )
                is_content = iter(
                    (forest.marginals(weights)[:, 0] >= min_probability).tolist()
                )
                texts += [_join_content_text(nodes, is_content) for nodes in trees]
            return pa.array(texts, pa.string())

        return pages_df.withColumn("text", extract_main_text("html"))


def _build_training_examples(batches: Batches) -> Batches:
    """Yield three variants of each labeled page: original, no article hints and no markup hints."""
    for batch in batches:
        batch = batch.filter(batch["main_text"].is_valid())
        pages = to_string_list(batch["html"])
        main_texts = to_string_list(batch["main_text"])
        for sample_hash, html, main_text in zip(
            batch["draw"].to_pylist(), pages, main_texts
        ):
            nodes = parse_page(html)
            variants = [
                nodes,
                *(
                    strip_markup_hints(nodes, keep_boilerplate)
                    for keep_boilerplate in (True, False)
                ),
            ]
            yield pa.record_batch(
                {
                    "draw": [sample_hash] * len(variants),
                    "parents": [_get_parent_indices(nodes)] * len(variants),
                    "features": [
                        _build_feature_matrix(variant).ravel() for variant in variants
                    ],
                    "labels": [_label_nodes(nodes, main_text)] * len(variants),
                }
            )


def _label_nodes(nodes: Sequence[Node], main_text: str) -> np.ndarray:
    """Label text blocks 1 if they align with ``main_text``, else 0. Elements are left unknown."""
    block_indices = [i for i, node in enumerate(nodes) if node.text]
    labels = np.full(len(nodes), UNKNOWN_LABEL)
    labels[block_indices] = 0
    lines = [" ".join(line.split()) for line in main_text.split("\n")]
    matcher = SequenceMatcher(None, [nodes[i].text for i in block_indices], lines)
    for start, _, count in matcher.get_matching_blocks():
        labels[block_indices[start : start + count]] = 1
    return labels


def _build_feature_matrix(nodes: Sequence[Node]) -> np.ndarray:
    features = compute_node_features(nodes)
    return np.array([features[name] for name in FEATURE_PRIORS], np.float32).T


def _get_parent_indices(nodes: Sequence[Node]) -> list[int]:
    return [node.parent for node in nodes]


def _join_content_text(nodes: Sequence[Node], content_mask: Iterable[bool]) -> str:
    return "\n".join(
        node.text
        for node, is_content in zip(nodes, content_mask)
        if is_content and node.text
    )
