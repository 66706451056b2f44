"""Identify a page's main content by pruning boilerplate with its site's style tree.

The tree's informative text locates the article body, and its importance scores determine which other branches are
boilerplate. A page's own text, classes and ids are not used here, so pages with the same layout are pruned the same way.
"""

from __future__ import annotations

from typing import NamedTuple

from barloom.llm.dom import PROSE_TAGS

# Weight of a node's contribution to its parent's branch score.
DEPTH_DECAY = 0.9
# Reader comments can have more text than the article, but come after it. The body is therefore the first container
# with at least this fraction of the largest container's informative text.
BODY_SHARE = 0.5
# Residual weight of a container that every page marks as boilerplate, in case all containers are marked.
_TOLERANCE = 0.01


class Node(NamedTuple):
    """A page node (see ``OUTLINE_FIELDS``) with its style tree metrics. Nodes not in the tree use the defaults."""

    above: int
    tag: str
    kind: int
    end: int
    repeats: float = 1.0
    prior: float = 1.0
    presentation: float = 0.0
    chars: float = 0.0
    informative: float = 0.0


def flag_content_nodes(nodes: list[Node], threshold: float) -> list[bool]:
    """Return whether each node's own text belongs to the article. Keep all nodes if none has informative text.

    The *main branch* is the body or its enclosing ``<article>``. Inside it, nodes that most pages mark as boilerplate
    are pruned. Other prose is kept even if repeated, and other containers are pruned only if their relative importance
    is below ``threshold`` squared. Outside it, a branch is pruned if its importance is below ``threshold`` times the
    main branch's, if it precedes a headline in the main branch, or if it follows the main branch in a container of a
    different kind.
    """
    body = _find_body(nodes)
    scores = _score_branches(nodes)
    if body is None:
        return [True] * len(nodes)
    body_path = _path_to_root(nodes, body)
    main = next((index for index in body_path if nodes[index].tag == "article"), body)
    child_on_path = dict(zip(body_path[1:], body_path)) | {body: body}
    cutoff = threshold * scores[main]
    in_main = [False]
    for index, node in enumerate(nodes[1:], start=1):
        in_main.append(index == main or in_main[node.above])
    headlines = (
        index
        for index, node in enumerate(nodes)
        if node.tag == "h1" and node.prior * scores[index] >= cutoff
    )
    has_headline = in_main[next(headlines, 0)]

    def should_keep(index: int, node: Node) -> bool:
        importance = node.prior * (1 - (1 - scores[index]) * (1 - node.presentation))
        if in_main[index]:
            return node.prior > 0.5 and (
                node.tag in PROSE_TAGS or importance >= threshold * cutoff
            )
        if child_on_path.get(node.above, node.above) != node.above:
            sibling = nodes[child_on_path[node.above]]
            if (
                index >= sibling.end
                and node.kind != sibling.kind
                and node.tag not in PROSE_TAGS
            ):
                return False
        return importance >= cutoff and not (has_headline and index < main)

    is_content = [True]
    for index, node in enumerate(nodes[1:], start=1):
        is_content.append(
            index in child_on_path
            or (is_content[node.above] and should_keep(index, node))
        )
    for index in body_path[body_path.index(main) + 1 :]:
        wrapper = nodes[index]
        is_content[index] = (
            not has_headline
            and wrapper.prior * wrapper.informative >= cutoff * wrapper.chars
        )
    return is_content


def _find_body(nodes: list[Node]) -> int | None:
    """Return the body's index, weighting each container by its own and its prose's text, averaged over repeats."""
    totals = [node.informative * (node.prior + _TOLERANCE) for node in nodes]
    for index, node in reversed(list(enumerate(nodes))):
        if node.tag in PROSE_TAGS and node.tag != "td":
            totals[node.above], totals[index] = totals[node.above] + totals[index], 0.0
    weights = [total / node.repeats for total, node in zip(totals, nodes)]
    min_weight = BODY_SHARE * max(weights)
    return next(
        (index for index, weight in enumerate(weights) if weight >= min_weight > 0),
        None,
    )


def _score_branches(nodes: list[Node]) -> list[float]:
    """Return the informative fraction of each branch's text, discounted by depth, or 1 for a branch without text."""
    informative = [node.informative for node in nodes]
    chars = [node.chars for node in nodes]
    for index in range(len(nodes) - 1, 0, -1):
        informative[nodes[index].above] += DEPTH_DECAY * informative[index]
        chars[nodes[index].above] += DEPTH_DECAY * chars[index]
    return [
        informative_chars / total if total else 1.0
        for informative_chars, total in zip(informative, chars)
    ]


def _path_to_root(nodes: list[Node], index: int) -> list[int]:
    path = [index]
    while path[-1]:
        path.append(nodes[path[-1]].above)
    return path
