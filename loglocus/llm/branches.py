"""Select a page's main-content branches using the node importances from its site's style tree."""

from collections.abc import Sequence
from typing import NamedTuple

from loglocus.llm.outline import (
    ARTICLE,
    BOX,
    FLOW,
    FURNITURE,
    HEADER,
    HEADLINE,
    PROSE,
    SUSPECT,
    Outline,
)

# Fraction of a node's importance that comes from its contents rather than its own presentation.
_ATTENUATION_FACTOR = 0.9
# Minimum weight of text that never varies, so that a site of duplicate articles still has a main branch.
_MIN_WEIGHT = 0.05
# A container next to the main branch is part of the article if it has at least this fraction of that branch's weight.
_PEER_RATIO = 0.4
# Weight multipliers used to score candidates for the main branch.
_SCORES_BY_KIND = {FLOW: 0, HEADLINE: 0, PROSE: 2, ARTICLE: 2}
_HEADLINE_SCORE = 3
_DECLARED_CONTENT_SCORE = 20
_DOMINANCE_THRESHOLD = 0.95
# Siblings with the same label are treated as sections of one article, except for these generic labels.
_PLAIN_LABELS = ("div", "table", "tr", "td", "article")


class NodeImportance(NamedTuple):
    """Variation of a node's layout and text across a site, each from 0 to 1. Defaults apply to a node seen once."""

    presentation: float = 1.0
    content: float = 1.0


class BranchScores:
    """Composite importance and weight of each branch of a page. Nodes are ordered with parents before children."""

    def __init__(self, outline: Outline, importances: Sequence[NodeImportance]):
        self._parents = outline.parents
        self._labels = outline.labels
        self._kinds = outline.kinds
        self._nodes = range(len(outline.parents))
        char_counts = [0] * len(self._nodes)
        plain_counts = [0] * len(self._nodes)
        for node, text, plain_chars in zip(
            outline.holders, outline.texts, outline.plain_chars, strict=True
        ):
            char_counts[node] += len(text)
            plain_counts[node] += plain_chars
        importances = self._with_plain_parts(importances, plain_counts)
        # Each node's nearest enclosing declared article, or 0 if there is none.
        self._articles = [0] * len(self._nodes)
        for node in self._nodes[1:]:
            self._articles[node] = (
                node
                if self._kinds[node] == ARTICLE
                else self._articles[self._parents[node]]
            )
        self._is_furniture = self._furniture(plain_counts)
        self._headlines = self._summed(
            [kind == HEADLINE for kind in self._kinds], self._is_furniture
        )
        self._peaks = self._peak_importances(char_counts, plain_counts, importances)
        self._weights = self._paragraph_weights(plain_counts, importances)

    def kept(self, threshold: float) -> list[bool]:
        """Return, for each node, whether its own text blocks are main content.

        A branch is pruned if none of its nodes reaches ``threshold`` times the importance of the main branch,
        or if it is not part of the same article as the main branch.
        """
        main_node = self._main_branch()
        path_to_root = [main_node]
        while path_to_root[-1]:
            path_to_root.append(self._parents[path_to_root[-1]])
        child_by_ancestor = dict(zip(path_to_root[1:], path_to_root, strict=False))
        is_pruned = [
            self._is_furniture[node]
            or self._peaks[node] < threshold * self._peaks[main_node]
            for node in self._nodes
        ]
        for node, parent in enumerate(self._parents):
            if node in child_by_ancestor or node == main_node:
                is_pruned[node] = False
            elif parent in child_by_ancestor and not self._continues(
                node, child_by_ancestor[parent], main_node
            ):
                is_pruned[node] = True
        is_main_content = [not pruned for pruned in self._inherited(is_pruned)]
        for node in child_by_ancestor:
            is_main_content[node] = (
                self._articles[node] > 0 or not self._articles[main_node]
            )
        return is_main_content

    def _main_branch(self) -> int:
        """Return the top container by weight, boosted for a content-like name, a headline or a declared article."""
        scores = [
            weight * _SCORES_BY_KIND.get(kind, 1)
            for weight, kind in zip(self._weights, self._kinds, strict=True)
        ]
        for node in {
            parent
            for parent, kind in zip(self._parents, self._kinds, strict=True)
            if kind == HEADLINE
        }:
            scores[node] *= _HEADLINE_SCORE
        return max(
            self._nodes,
            key=lambda node: scores[node]
            * (_DECLARED_CONTENT_SCORE if self._articles[node] else 1),
        )

    def _continues(self, node: int, sibling: int, main_node: int) -> bool:
        """Return whether ``node`` is in the same article as ``sibling``, which is on the path to the main branch."""
        if self._headlines[node] and not self._headlines[sibling]:
            return True
        is_peer = self._weights[node] >= _PEER_RATIO * self._weights[main_node]
        if main_article := self._articles[main_node]:
            parent_article = self._articles[self._parents[node]]
            is_lead = parent_article > 0 and self._kinds[node] < BOX
            return (
                parent_article == main_article
                or is_lead
                or (self._kinds[node] == ARTICLE and is_peer)
            )
        has_matching_label = (
            self._labels[node] == self._labels[sibling]
            and self._labels[node] not in _PLAIN_LABELS
        )
        is_flow = self._kinds[node] < BOX and self._labels[node].partition(" ")[
            0
        ] not in ("tr", "td")
        return has_matching_label or is_peer or is_flow

    def _with_plain_parts(
        self, importances: Sequence[NodeImportance], plain_counts: list[int]
    ) -> list[NodeImportance]:
        """Raise unnamed lists, quotes and tables in prose to their parent's importance, even if their cells repeat."""
        importances = list(importances)
        is_prose = [count > 0 for count in plain_counts]
        for node in self._nodes[1:]:
            parent = self._parents[node]
            if (
                is_prose[parent]
                and self._kinds[node] < BOX
                and " " not in self._labels[node]
            ):
                is_prose[node] = True
                importances[node] = max(
                    importances[node],
                    importances[parent],
                    key=lambda importance: importance.content,
                )
        return importances

    def _furniture(self, plain_counts: list[int]) -> list[bool]:
        """Return, for each node, whether the markup identifies it as boilerplate.

        A boilerplate-like name is ignored on page wrappers. A wrapper contains either most of the page's text and
        its headline, or nearly all of the text with most of it inside a container that is not suspected boilerplate.
        """
        subtree_chars = self._summed(plain_counts)
        landmark_counts = self._summed(
            [label.partition(" ")[0] in ("h1", "main") for label in self._labels]
        )
        majority_nodes = [
            node for node in self._nodes if 2 * subtree_chars[node] > subtree_chars[0]
        ]
        wrappers = {node for node in majority_nodes if landmark_counts[node]}
        wrapper_candidates = (
            self._parents[node]
            for node in majority_nodes
            if node and BOX <= self._kinds[node] <= ARTICLE
        )
        wrappers.update(
            node
            for node in wrapper_candidates
            if subtree_chars[node] >= _DOMINANCE_THRESHOLD * subtree_chars[0]
        )

        def is_boilerplate(node: int, parent: int) -> bool:
            if self._kinds[node] == HEADER:
                return not (
                    self._articles[node]
                    or self._kinds[parent] == PROSE
                    or parent
                    and plain_counts[parent]
                )
            return self._kinds[node] == FURNITURE or (
                self._kinds[node] == SUSPECT and node not in wrappers
            )

        return self._inherited(
            [is_boilerplate(node, parent) for node, parent in enumerate(self._parents)]
        )

    def _peak_importances(
        self,
        char_counts: list[int],
        plain_counts: list[int],
        importances: Sequence[NodeImportance],
    ) -> list[float]:
        """Return the maximum composite importance in each branch, weighted by text length. Link text scores zero."""
        total_chars = self._summed(char_counts, self._is_furniture)
        total_plain = self._summed(plain_counts, self._is_furniture)
        content_scores = [
            count * importance.content
            for count, importance in zip(plain_counts, importances, strict=True)
        ]
        max_importances = [0.0] * len(self._nodes)
        for node in reversed(self._nodes):
            if total_chars[node]:
                score = (
                    _ATTENUATION_FACTOR * content_scores[node]
                    + (1 - _ATTENUATION_FACTOR)
                    * importances[node].presentation
                    * total_plain[node]
                )
                max_importances[node] = max(
                    max_importances[node], score / total_chars[node]
                )
                if node:
                    content_scores[self._parents[node]] += score
                    max_importances[self._parents[node]] = max(
                        max_importances[self._parents[node]], max_importances[node]
                    )
        return max_importances

    def _paragraph_weights(
        self, plain_counts: list[int], importances: Sequence[NodeImportance]
    ) -> list[float]:
        """Sum importance-weighted text length per branch, halving at each container so it peaks near paragraphs."""
        weights = [
            0 if is_boilerplate else count * max(importance.content, _MIN_WEIGHT)
            for count, importance, is_boilerplate in zip(
                plain_counts, importances, self._is_furniture, strict=True
            )
        ]
        for node in reversed(self._nodes[1:]):
            weights[self._parents[node]] += weights[node] / (
                2 if self._kinds[node] >= BOX else 1
            )
        return weights

    def _summed(
        self, values: Sequence[int], is_excluded: Sequence[bool] | None = None
    ) -> list[int]:
        """Sum ``values`` over each node's subtree, skipping excluded nodes."""
        totals = [
            0 if is_excluded and is_excluded[node] else value
            for node, value in enumerate(values)
        ]
        for node in reversed(self._nodes[1:]):
            totals[self._parents[node]] += totals[node]
        return totals

    def _inherited(self, flags: list[bool]) -> list[bool]:
        """Propagate each node's flag to its descendants in place and return ``flags``."""
        for node in self._nodes[1:]:
            flags[node] = flags[node] or flags[self._parents[node]]
        return flags
