"""DOM node features and their prior weights for the content extraction model."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence

import numpy as np

from termwatch.llm.dom import BOILERPLATE_WORDS, TEXT_TAG, Node

# Prior weights of each feature for three cases: a content node, a content node with a non-content
# parent, and a non-content node with a content parent. "Furniture" in a key means boilerplate.
FEATURE_PRIORS = {
    "bias": (-0.5, -4, -4),
    "is_text": (0, -2, -2),
    "is_heading": (0.3, 0, 0),
    "is_paragraph": (0.2, 0, 0),
    "length": (0.3, 0, 0),
    "link_density": (-0.5, 0, 0),
    "is_article": (0, 8, 0),
    "in_article": (2.5, 0, 0),
    "outside_article": (-3.5, 0, 0),
    "is_named_content": (0, 4, 0),
    "in_named_content": (1.2, 0, 0),
    "is_densest": (0, 4, 0),
    "in_densest": (1.2, 0, 0),
    "is_furniture": (0, 0, 8),
    "in_furniture": (-4, 0, 0),
}

# Tags that indicate boilerplate, and words commonly used to name the main content element.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav search".split())
_CONTENT_WORDS = frozenset("article content entry main post story".split())

_HEADING_TAGS = frozenset(f"h{level}" for level in range(1, 7))
_PROSE_TAGS = _HEADING_TAGS | {TEXT_TAG, "p", "pre", "blockquote", "li", "ul", "ol"}
_CHILD_CONTAINER_WEIGHT = 0.6
_HEADLINE_BONUS = 2
_MAX_BOILERPLATE_FORM_LENGTH = 400
_MIN_MENU_LINKS = 3
_MIN_MENU_LINK_DENSITY = 0.7


def compute_node_features(nodes: Sequence[Node]) -> dict[str, Sequence[float]]:
    """Compute each feature in ``FEATURE_PRIORS`` for every node."""
    tags = [node.tag for node in nodes]
    text_lengths = _sum_subtrees(nodes, [len(node.text) for node in nodes])
    link_lengths = _sum_subtrees(
        nodes, [len(node.text) * node.linked for node in nodes]
    )
    link_density = [
        linked / max(total, 1) for linked, total in zip(link_lengths, text_lengths)
    ]

    has_content_name = [not node.names.isdisjoint(_CONTENT_WORDS) for node in nodes]
    is_boilerplate = _flag_boilerplate(
        nodes, has_content_name, text_lengths, link_density
    )
    in_boilerplate = np.array(_propagate_to_descendants(nodes, is_boilerplate))
    is_article = _flag_article_elements(nodes, in_boilerplate)
    in_article = _propagate_to_descendants(nodes, is_article) & ~in_boilerplate
    is_densest = _flag_densest_container(nodes, in_boilerplate)
    return {
        "bias": [1] * len(nodes),
        "is_text": [tag == TEXT_TAG for tag in tags],
        "is_heading": [tag in _HEADING_TAGS for tag in tags],
        "is_paragraph": [tag == "p" for tag in tags],
        "length": [min(math.log1p(len(node.text)) / 6, 1) for node in nodes],
        "link_density": link_density,
        "is_article": is_article,
        "in_article": in_article,
        "outside_article": ~in_article & any(is_article),
        "is_named_content": has_content_name & ~in_boilerplate,
        "in_named_content": _propagate_to_descendants(nodes, has_content_name)
        & ~in_boilerplate,
        "is_densest": is_densest,
        "in_densest": _propagate_to_descendants(nodes, is_densest) & ~in_boilerplate,
        "is_furniture": is_boilerplate,
        "in_furniture": in_boilerplate,
    }


def strip_markup_hints(nodes: Sequence[Node], keep_boilerplate: bool) -> list[Node]:
    """Replace semantic tags with ``div`` and clear node names, optionally skipping boilerplate."""

    def strip_hints(node: Node) -> Node:
        has_boilerplate_tag = node.tag in _BOILERPLATE_TAGS | {"header"}
        if keep_boilerplate and (has_boilerplate_tag or node.names & BOILERPLATE_WORDS):
            return node
        is_semantic = has_boilerplate_tag or node.tag in ("article", "main")
        return node._replace(tag="div" if is_semantic else node.tag, names=frozenset())

    return [strip_hints(node) for node in nodes]


def _flag_boilerplate(
    nodes: Sequence[Node],
    has_content_name: list[bool],
    text_lengths: list[float],
    link_density: list[float],
) -> list[bool]:
    """Flag link lists and elements marked up as menus, ads, comments or similar boilerplate."""
    link_counts = _sum_subtrees(nodes, [node.links for node in nodes])
    headline_counts = _sum_subtrees(
        nodes, [node.tag in ("h1", "main") for node in nodes]
    )
    in_article = _propagate_to_descendants(
        nodes, [node.tag == "article" for node in nodes]
    )
    in_content = _propagate_to_descendants(
        nodes, [named or n.tag == "main" for n, named in zip(nodes, has_content_name)]
    )
    flags = [False]
    for i, node in enumerate(nodes[1:], start=1):
        is_header = node.tag == "header" or "header" in node.names
        has_boilerplate_hint = node.tag == "form" or not node.names.isdisjoint(
            BOILERPLATE_WORDS
        )
        # Some sites wrap the whole page in a form, or in an element named after the page layout.
        text_ratio = text_lengths[i] / max(text_lengths[0], 1)
        is_page_form = (
            node.tag == "form"
            and text_ratio > 0.9
            and text_lengths[i] > _MAX_BOILERPLATE_FORM_LENGTH
        )
        wraps_page = is_page_form or (headline_counts[i] > 0 and text_ratio > 0.5)
        flags.append(
            (node.tag in _BOILERPLATE_TAGS and node.tag != "form")
            or (
                has_boilerplate_hint
                and not wraps_page
                and node.tag not in _HEADING_TAGS
            )
            or (is_header and not in_article[i] and not in_content[i])
            or (node.tag == "article" and in_article[node.parent] and not wraps_page)
            or (
                link_counts[i] >= _MIN_MENU_LINKS
                and link_density[i] >= _MIN_MENU_LINK_DENSITY
                and not headline_counts[i]
            )
        )
    return flags


def _flag_article_elements(
    nodes: Sequence[Node], in_boilerplate: np.ndarray
) -> list[bool]:
    """Flag the elements marked up as the article, using the most specific markup available."""
    headline_counts = _sum_subtrees(nodes, [node.tag == "h1" for node in nodes])
    priorities = [
        (
            0
            if is_excluded
            else 2 + (count > 0) if node.tag == "article" else node.tag == "main"
        )
        for node, count, is_excluded in zip(
            nodes, headline_counts, in_boilerplate.tolist()
        )
    ]
    max_priority = max(max(priorities), 1)
    return [priority == max_priority for priority in priorities]


def _flag_densest_container(
    nodes: Sequence[Node], in_boilerplate: np.ndarray
) -> list[bool]:
    """Flag the container with the most non-link text, if the page has any.

    A container's own paragraphs get full weight. A group of similar child containers adds a
    fraction of its score, so that a multi-part article is selected as a whole. A container that
    holds the headline gets a bonus.
    """
    container_ids = []
    scores = [0.0] * len(nodes)
    headline_containers = set()
    for i, (node, is_excluded) in enumerate(zip(nodes, in_boilerplate.tolist())):
        container_ids.append(
            container_ids[node.parent] if node.tag in _PROSE_TAGS else i
        )
        scores[container_ids[i]] += (
            0 if is_excluded else len(node.text) * (1 - node.linked)
        )
        if node.tag == "h1":
            headline_containers.add(container_ids[i])

    groups_by_parent = defaultdict(lambda: defaultdict(list))
    for i in sorted(set(container_ids), reverse=True):
        child_groups = groups_by_parent.pop(i, {})
        totals = (
            sum(group)
            for (tag, *_), group in child_groups.items()
            if len(group) > 2 or tag == "section"
        )
        scores[i] += _CHILD_CONTAINER_WEIGHT * max(totals, default=0)
        if i and scores[i]:
            node = nodes[i]
            groups_by_parent[container_ids[node.parent]][
                node.tag, node.names, bool(child_groups)
            ].append(scores[i])
        scores[i] *= _HEADLINE_BONUS if i in headline_containers else 1
    max_score = max(scores)
    return [score == max_score > 0 for score in scores]


def _sum_subtrees(nodes: Sequence[Node], values: list[float]) -> list[float]:
    """Sum ``values`` over each node's subtree, updating the list in place."""
    for i in range(len(nodes) - 1, 0, -1):
        values[nodes[i].parent] += values[i]
    return values


def _propagate_to_descendants(
    nodes: Sequence[Node], flags: Sequence[bool]
) -> list[bool]:
    """Return whether each node or any of its ancestors is flagged."""
    flags = list(flags)
    for i in range(1, len(nodes)):
        flags[i] = flags[i] or flags[nodes[i].parent]
    return flags
