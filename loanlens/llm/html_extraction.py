"""Main-text extraction from web pages using minimum-cut labelling (Greig et al., 1989).

Each block of a page is a graph node. Its source capacity is a logistic classifier's cost of
labelling it boilerplate, and its sink capacity is the cost of labelling it content. Smoothness
edges connect blocks that are adjacent or close in the DOM tree, so a short paragraph is labelled
with its article and a long notice with its footer. The minimum cut is the lowest-cost labelling.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, explode, xxhash64

from loanlens.llm.html_blocks import (
    BOILERPLATE_TAGS,
    HEADING_TAGS,
    PROSE_TAGS,
    Block,
    Element,
    Page,
    parse_page,
)
from loanlens.llm.min_cut import solve_min_cut
from loanlens.llm.texts import map_texts

# Text and layout features of a block, with their prior weights (log-odds of being content).
FEATURE_PRIOR = {
    "constant": -2.5,
    "length": 0.4,
    "link_share": -4.0,
    "ends_sentence": 0.5,
    "is_prose": 0.5,
    "is_headline": 5.0,
    "in_main": 4.0,
    "nesting_in_main": -1.5,
    "is_copyright": -2.0,
}

# Log-odds offset for each markup label: boilerplate (-1), unlabelled (0) or content (1).
_MARKUP_LOG_ODDS = {-1: -10.0, 0: 0.0, 1: 1.0}

# Capacities are integers (log-odds scaled by 100), so the flow computation is exact.
_SCALE = 100
_ADJACENT, _SIBLINGS = 150, 50

_SENTENCE_ENDS = '.!?…。！？"”'


def _repeats_title(block: Block, title: str) -> bool:
    """Check whether a block is a heading matching most of the title, not just the site name."""
    is_long_heading = block.element.tag in HEADING_TAGS and 2 * len(block.text) > len(
        title
    )
    return is_long_heading and block.text in title


def _propagate_markup_labels(page: Page) -> dict[Element, int]:
    """Return each element's markup label, including labels inherited from its ancestors.

    A boilerplate label from a form or class name is ignored on an article that contains the
    headline, and on a wrapper that contains the headline and most of the text.
    """
    title, blocks, elements = page
    cum_chars = [
        0,
        *accumulate(len(block.text) * (1 - block.link_share) for block in blocks),
    ]
    wrappers = {block.element for block in blocks if _repeats_title(block, title)}
    for element in reversed(elements):
        if element.tag in ("h1", "main") or element in wrappers:
            wrappers.add(element.parent)
    labels = {elements[0]: 0}
    for element in elements[1:]:
        label = element.mark
        if label < 0 and element in wrappers and element.tag not in BOILERPLATE_TAGS:
            n_chars = cum_chars[element.blocks.stop] - cum_chars[element.blocks.start]
            label = (
                1
                if element.tag in ("article", "main")
                else -(2 * n_chars <= cum_chars[-1])
            )
        parent_label = labels[element.parent]
        labels[element] = parent_label if parent_label < 0 or not label else label
    return labels


def _find_containers(elements: Sequence[Element]) -> dict[Element, Element]:
    """Map each element to its nearest layout container, which may be the element itself."""
    layout_cells = {
        child.parent for child in elements if child.tag in ("p", "div", "h1")
    }
    containers: dict[Element, Element] = {}
    for element in elements:
        is_layout = element.tag not in PROSE_TAGS or (
            element.tag == "td" and element in layout_cells
        )
        containers[element] = element if is_layout else containers[element.parent]
    return containers


def _find_main_container(
    page: Page, labels: dict[Element, int], containers: dict[Element, Element]
) -> Element | None:
    """Find the container with the most non-link prose in its nearest descendants.

    Content markup and a headline boost a container's score.
    """
    scores: dict[Element, float] = defaultdict(float)
    headline_boosts: dict[Element, int] = defaultdict(lambda: 1)
    for block in page.blocks:
        if labels[block.element] < 0:
            if _repeats_title(block, page.title):
                headline_boosts[block.element.parent.parent] = 10
            continue
        container, weight = containers[block.element], len(block.text) * (
            1 - block.link_share
        )
        if block.element.tag in HEADING_TAGS or (
            weight < 80 and block.text[-1] not in _SENTENCE_ENDS
        ):
            weight /= 10
        # Treat a single-block container as a paragraph of its parent.
        if len(container.blocks) == 1 and container.parent and container.mark <= 0:
            container = containers[container.parent]
        if _repeats_title(block, page.title):
            headline_boosts[container] = 10
        elif block.element.tag == "h1" and block.link_share < 1:
            headline_boosts[container] = max(headline_boosts[container], 3)
        for decay in (1, 0.5, 0.15):
            scores[container] += decay * weight
            if container.parent is None:
                break
            container = containers[container.parent]

    def get_boosted_score(container: Element) -> float:
        markup_boost = (
            4 if container.tag == "article" else 1.5 if container.mark > 0 else 1
        )
        return scores[container] * markup_boost * headline_boosts[container]

    return max(scores, key=get_boosted_score, default=None)


def _find_headline_index(page: Page, main: Element) -> int | None:
    """Return the headline's block index, searching the main container, then just before it."""
    preceding_indices = range(main.blocks.start - 1, max(main.blocks.start - 4, -1), -1)
    for index in (*main.blocks, *preceding_indices):
        block = page.blocks[index]
        if block.element.tag == "h1" or _repeats_title(block, page.title):
            return index
    return None


def _compute_nesting_depths(
    elements: Sequence[Element], main: Element
) -> dict[Element, int]:
    """Map each element in the main container to its depth in wrapper divs not labelled content.

    Siblings with the same ``names`` as the main container are included, because an article may be
    split across them.
    """
    depths = {main: 0}
    for element in elements[1:]:
        if element.parent in depths:
            is_wrapper = (
                element.tag == "div" and element.mark <= 0 and len(element.blocks) > 1
            )
            depths[element] = depths[element.parent] + is_wrapper
        elif main.names and (element.parent, element.names) == (
            main.parent,
            main.names,
        ):
            depths[element] = 0
    return depths


def extract_block_features(html: str) -> tuple[list[Block], np.ndarray, list[int]]:
    """Return a page's blocks, feature matrix (in ``FEATURE_PRIOR`` order) and markup labels."""
    _, blocks, elements = page = parse_page(html)
    labels = _propagate_markup_labels(page)
    containers = _find_containers(elements)
    main = _find_main_container(page, labels, containers)
    headline_index = main and _find_headline_index(page, main)
    depths = _compute_nesting_depths(elements, main) if main else {}
    features = [
        (
            1,
            min(math.log(len(block.text) / 40), 3),
            block.link_share,
            block.text[-1] in _SENTENCE_ENDS,
            block.element.tag in PROSE_TAGS,
            index == headline_index,
            block.element in depths,
            min(depths.get(block.element, 0), 3),
            block.text.startswith("©"),
        )
        for index, block in enumerate(blocks)
    ]
    # Teasers and comments often use article markup too, so only trust it in the main container.
    block_labels = [
        min(labels[block.element], int(block.element in depths)) for block in blocks
    ]
    if headline_index is not None:
        # An article's header is boilerplate, except for the headline.
        ancestor = blocks[headline_index].element.parent.parent
        if (
            ancestor
            and labels[ancestor] + _repeats_title(blocks[headline_index], page.title)
            > 0
        ):
            block_labels[headline_index] = 1
    return (
        blocks,
        np.array(features, float).reshape(-1, len(FEATURE_PRIOR)),
        block_labels,
    )


def _tree_distance(first: Element, second: Element, limit: int = 6) -> int:
    steps = 0
    while first is not second and steps < limit:
        if first.depth < second.depth:
            first, second = second, first
        first, steps = first.parent, steps + 1
    return steps


def build_smoothness_edges(
    blocks: Sequence[Block], labels: Sequence[int]
) -> Iterator[tuple[int, ...]]:
    """Yield edges from each block to the previous block and the previous sibling of its type.

    The weight of an edge to the previous block decays with tree distance. Cuts at markup
    boundaries cost nothing: edges skip over labelled boilerplate, so ads between paragraphs do not
    split an article.
    """
    last_index: dict[object, int] = {}
    for index, (block, label) in enumerate(zip(blocks, labels)):
        element, is_boilerplate = block.element, label < 0
        if is_boilerplate in last_index:
            distance = _tree_distance(
                blocks[last_index[is_boilerplate]].element, element
            )
            yield last_index[is_boilerplate], index, _ADJACENT >> max(distance - 2, 0)
        key = (
            is_boilerplate,
            element.parent,
            "p" if element.tag in HEADING_TAGS else element.tag,
        )
        if key in last_index:
            yield last_index[key], index, _SIBLINGS
        last_index[is_boilerplate] = last_index[key] = index


@dataclass(frozen=True)
class BlockClassifier:
    """Content/boilerplate classifier with one weight per feature in ``FEATURE_PRIOR``."""

    weights: tuple[float, ...] = tuple(FEATURE_PRIOR.values())

    def extract(self, html: str) -> str:
        """Return the text of a page's content blocks in document order, one block per line."""
        blocks, features, labels = extract_block_features(html)
        log_odds = features @ self.weights + [
            _MARKUP_LOG_ODDS[label] for label in labels
        ]
        # The cut depends only on the difference between a block's two costs, i.e. its log-odds.
        terminal_capacities = (log_odds * _SCALE).astype(int).tolist()
        is_content = solve_min_cut(
            terminal_capacities, build_smoothness_edges(blocks, labels)
        )
        return "\n".join(block.text for block, keep in zip(blocks, is_content) if keep)

    def main_text(self, html: Column | str) -> Column:
        """Apply ``extract`` independently to each page in an HTML column.

        Null, empty and all-boilerplate pages return an empty string. Malformed markup is parsed on
        a best-effort basis, and blocks whose label costs tie are dropped. There is no limit on
        page length or nesting depth. Duplicate pages return the same text, other columns are
        ignored, and empty input produces empty output.
        """
        return map_texts(html, self.extract, "string")


def train_block_classifier(
    pages: DataFrame,
    max_pages: int = 500,
    blocks_per_page: int = 200,
    prior_strength: float = 0.2,
) -> BlockClassifier:
    """Fit the classifier on a bounded sample of pages, using their markup as weak labels.

    The learned weights generalise to pages without semantic markup. If there are no labelled
    blocks (e.g. the input is empty), the weights default to ``FEATURE_PRIOR``.

    Args:
        pages: DataFrame with ``page_id`` and ``html``. Duplicate ids count once and null ids are
            ignored.
        max_pages: Maximum number of pages to sample.
        blocks_per_page: Maximum number of labelled blocks to sample per page, evenly spaced.
        prior_strength: Strength of L2 regularisation towards the prior, relative to the mean loss
            per block.
    """

    def extract_examples(html: str) -> list[np.ndarray]:
        _, features, labels = extract_block_features(html)
        labelled = np.column_stack([features, labels])[np.flatnonzero(labels)]
        return list(labelled[:: len(labelled) // blocks_per_page + 1])

    sampled_ids = pages.select("page_id").orderBy(xxhash64("page_id")).limit(max_pages)
    sample = pages.select("page_id", "html").join(
        broadcast(sampled_ids), "page_id", "semi"
    )
    deduped = sample.groupBy("page_id").agg(F.min("html").alias("html"))
    rows = deduped.select(
        explode(map_texts("html", extract_examples, "array<array<double>>"))
    ).collect()
    if not rows:
        return BlockClassifier()
    examples = np.array(sorted(row[0] for row in rows))
    features = examples[:, :-1]
    is_content = examples[:, -1] > 0
    prior = np.array(list(FEATURE_PRIOR.values()))
    # Balance the classes; otherwise the number of menu items would determine what is kept.
    sample_weights = 0.5 / np.bincount(is_content)[is_content.astype(int)]
    # This is an upper bound on the logistic loss Hessian, so steps scaled by it always descend.
    hessian_bound = (
        features.T * sample_weights @ features / 4 + prior_strength * np.eye(len(prior))
    )
    weights = prior.copy()
    for _ in range(100):
        errors = 0.5 + 0.5 * np.tanh(features @ weights / 2) - is_content
        gradient = features.T @ (sample_weights * errors) + prior_strength * (
            weights - prior
        )
        weights -= np.linalg.solve(hessian_bound, gradient)
    return BlockClassifier(tuple(weights.tolist()))
