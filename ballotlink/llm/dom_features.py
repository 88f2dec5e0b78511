"""Columnar DOM trees for batches of pages, with feature extraction and constrained decoding."""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ballotlink.llm.arrays import sizes_to_offsets, offsets_to_segment_ids, run_offsets
from ballotlink.llm.dom import (
    BOILERPLATE_CUES,
    CONTENT_CUES,
    CUES,
    KINDS,
    Node,
    parse_page,
)
from ballotlink.llm.shapes import notice_ratio


class DomForest:
    """The DOM trees of a batch of pages. Node ``i``'s subtree is the range ``[i, end[i])``."""

    def __init__(self, pages: Iterable[str]):
        nodes: list[Node] = []
        for html in pages:
            parse_page(html, nodes)
        *numeric_cols, texts = zip(*nodes) if nodes else [()] * len(Node._fields)
        self.parent, self.depth, self.kind, self.cues, self.link_chars = np.array(
            numeric_cols, np.intp
        )
        self.texts = pa.array(texts, pa.string())
        self.node = np.arange(len(nodes))
        self.page_offsets = np.append(np.flatnonzero(self.depth == 0), len(nodes))
        self.page = offsets_to_segment_ids(self.page_offsets)
        self.is_text = self.kind == KINDS["text"]
        by_depth = self.depth.argsort(kind="stable")
        self._levels = np.split(by_depth, run_offsets(self.depth[by_depth])[1:-1])[1:]
        self.end = self.node + 1
        for level in reversed(self._levels):
            np.maximum.at(self.end, self.parent[level], self.end[level])

    def within(self, values: np.ndarray) -> np.ndarray:
        """Sum integer or boolean values over each node's subtree."""
        prefix_sums = sizes_to_offsets(values)
        return prefix_sums[self.end] - prefix_sums[:-1]

    def _from_above(self, values: np.ndarray, combine: np.ufunc) -> np.ndarray:
        """Combine each node's value with the values of all its ancestors."""
        values = values.copy()
        for level in self._levels:
            values[level] = combine(values[level], values[self.parent[level]])
        return values

    def _nearest(self, mask: np.ndarray) -> np.ndarray:
        """Return each node's nearest ancestor-or-self in ``mask``, defaulting to the page root."""
        return self._from_above(
            np.where(mask | (self.depth == 0), self.node, 0), np.maximum
        )

    def _best_of_page(self, values: np.ndarray) -> np.ndarray:
        """For each node, return the first node in its page with the maximum value."""
        return np.lexsort((-values, self.page))[self.page_offsets[:-1]][self.page]

    def decode(self, logits: np.ndarray) -> np.ndarray:
        """Return the keep mask that maximizes the logit sum with no kept node under a dropped one.

        A node's score is its own logit plus the positive scores of its children. Confident content
        therefore keeps an uncertain wrapper, and confident boilerplate drops its uncertain lines.
        """
        scores = logits.astype(float)
        for level in reversed(self._levels):
            np.add.at(scores, self.parent[level], np.maximum(scores[level], 0))
        return self._from_above(scores > 0, np.logical_and)

    def features(self) -> np.ndarray:
        """Return the feature matrix, with one row per feature and one column per node."""
        parent = self.parent
        root = self.page_offsets[self.page]
        element = np.where(self.is_text, parent, self.node)
        own_chars = pc.utf8_length(self.texts).to_numpy()
        n_chars = self.within(own_chars)
        n_blocks = self.within(self.is_text)
        link_density = self.within(self.link_chars) / np.maximum(n_chars, 1)
        page_share = n_chars / np.maximum(n_chars[root], 1)
        avg_block_length = n_chars / np.maximum(n_blocks, 1)
        notice_chars = (own_chars * notice_ratio(self.texts)).astype(np.int64)
        notice_density = self.within(notice_chars) / np.maximum(n_chars, 1)
        n_titles = self.within(self.kind == KINDS["title"])
        n_articles = self.within(self.cues & CUES["article"] > 0)
        has_content_cue = self.cues & CONTENT_CUES > 0
        has_boilerplate_cue = self.cues & BOILERPLATE_CUES > 0
        inherited_cues = self._from_above(self.cues, np.bitwise_or)
        # An article wrapper may have boilerplate cues if it is named after a sidebar or comments.
        is_wrapper = (n_titles > 0) & (
            (n_articles > 0) | has_content_cue | (page_share > 0.5)
        )
        in_boilerplate = self._from_above(
            has_boilerplate_cue & ~is_wrapper, np.logical_or
        )
        in_content = (inherited_cues & CONTENT_CUES > 0) & ~in_boilerplate

        rows = [
            self.is_text,
            self.depth,
            n_chars,
            n_blocks,
            n_chars / (self.end - self.node),
        ]
        rows += [
            link_density,
            notice_density,
            in_content,
            n_articles[root],
            n_chars[root],
        ]
        rows += [self.within(in_content)[root] > 0, self.kind[element]]
        rows += [self.kind[parent[element]], self.kind[element] == KINDS["paragraph"]]
        rows += [inherited_cues & cue > 0 for cue in CUES.values()]
        rows += [in_boilerplate]
        for ancestor in (element, parent[element], parent[parent[element]]):
            rows += [
                link_density[ancestor],
                page_share[ancestor],
                avg_block_length[ancestor],
                n_titles[ancestor],
            ]
        content_node = self._nearest(has_content_cue)
        boilerplate_node = self._nearest(has_boilerplate_cue)
        rows += [
            content_node != root,
            boilerplate_node != root,
            np.sign(self.depth[content_node] - self.depth[boilerplate_node]),
        ]
        for cue_node in (content_node, boilerplate_node):
            rows += [
                self.depth[element] - self.depth[cue_node],
                page_share[cue_node],
                n_titles[cue_node],
            ]
        rows += [
            n_articles[boilerplate_node],
            link_density[boilerplate_node],
            notice_density[parent[element]],
        ]
        rows += [row[element] for row in self._sibling_features(n_chars, link_density)]

        # The most likely article body is the element whose single-block children have most prose.
        container = self._nearest(n_blocks > 1)
        rows += [
            n_blocks[container],
            avg_block_length[container],
            link_density[container],
            page_share[container],
        ]
        prose_score = (own_chars - self.link_chars) * np.where(in_boilerplate, 0.05, 1)
        body_score = np.bincount(container, prose_score, len(parent)) * (
            1 + 3 * in_content
        )
        rows += self._place_features(
            self._best_of_page(body_score), n_titles, page_share
        )
        title_score = (self.kind == KINDS["title"]) * n_chars * (1.1 - link_density)
        rows += self._place_features(
            self._best_of_page(title_score), n_titles, page_share
        )
        return np.array(rows, np.float32)

    def _sibling_features(
        self, n_chars: np.ndarray, link_density: np.ndarray
    ) -> list[np.ndarray]:
        children = np.flatnonzero(self.depth > 0)
        children = children[self.parent[children].argsort(kind="stable")]
        pair_starts = np.flatnonzero(np.diff(self.parent[children]) == 0)
        prev_sibling = self.node.copy()
        next_sibling = self.node.copy()
        prev_sibling[children[pair_starts + 1]] = children[pair_starts]
        next_sibling[children[pair_starts]] = children[pair_starts + 1]
        n_siblings = np.bincount(self.parent[children], minlength=len(n_chars))[
            self.parent
        ]
        parent_kind_key = self.parent * len(KINDS) + self.kind
        parent_share = n_chars / np.maximum(n_chars[self.parent], 1)
        rows = [
            n_siblings,
            np.bincount(parent_kind_key)[parent_kind_key],
            parent_share,
            parent_share * n_siblings,
        ]
        for sibling in (prev_sibling, next_sibling):
            base_features = n_chars, link_density, self.kind
            rows += [
                np.where(sibling == self.node, -1, row[sibling])
                for row in base_features
            ]
        return rows

    def _place_features(
        self, reference_node: np.ndarray, n_titles: np.ndarray, page_share: np.ndarray
    ) -> list[np.ndarray]:
        """Return features for each node's position relative to a reference node in its page."""
        contains_reference = (self.node <= reference_node) & (reference_node < self.end)
        common_ancestor = self._nearest(contains_reference)
        side = (self.node >= self.end[reference_node]).astype(int) - (
            self.end <= reference_node
        )
        steps_up = self.depth - self.depth[common_ancestor]
        reference_depth = self.depth[reference_node]
        return [
            side,
            steps_up,
            reference_depth - self.depth[common_ancestor],
            n_titles[common_ancestor],
            page_share[common_ancestor],
        ]
