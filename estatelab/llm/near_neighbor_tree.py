"""A geometric near-neighbour access tree over a codebook's entries.

Each node has a few split points and one subtree per split point, and keeps
for every split point and subtree the range of distances between them.  A
query's distance to a split point then rules out all subtrees whose range
cannot hold anything as near as the best entry so far.  Ranges and distances
are rounded outwards, and only strictly farther subtrees go, so ties remain and
integers decide them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

SPLITS = 4
# Relative room for rounding; square roots and sums of doubles err by far less.
SLACK = 1e-12


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared Euclidean distances of integer vectors, row by row."""
    return ((a - b) ** 2).sum(axis=-1)


@dataclass
class Node:
    """``lowest[i, j]`` and ``highest[i, j]`` bound the distances from split point i to all of subtree j."""

    splits: np.ndarray
    children: list[Node | None]
    lowest: np.ndarray
    highest: np.ndarray


def build(entries: np.ndarray, members: np.ndarray | None = None) -> Node:
    """Tree over the rows of ``entries``; split points lie far apart, other rows join the nearest one."""
    members = np.arange(len(entries)) if members is None else members
    splits = [members[0]]
    nearest = squared_distances(entries[members], entries[splits[0]])
    while len(splits) < min(SPLITS, len(members)):
        nearest[np.isin(members, splits)] = -1
        splits.append(members[nearest.argmax()])
        nearest = np.minimum(nearest, squared_distances(entries[members], entries[splits[-1]]))
    splits = np.array(splits)
    others = members[~np.isin(members, splits)]
    home = squared_distances(entries[others, None], entries[None, splits]).argmin(axis=1)
    parts = [others[home == j] for j in range(len(splits))]
    distances = [
        np.sqrt(squared_distances(entries[splits, None], entries[None, np.append(part, split)]))
        for part, split in zip(parts, splits, strict=True)
    ]
    return Node(
        splits,
        [build(entries, part) if len(part) else None for part in parts],
        np.stack([d.min(axis=1) for d in distances], axis=1) * (1 - SLACK),
        np.stack([d.max(axis=1) for d in distances], axis=1) * (1 + SLACK),
    )


def nearest_entries(tree: Node, entries: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of each query's nearest entry, the lower one at equal distance, and the squared distance."""
    best = np.full(len(queries), len(entries))
    error = np.full(len(queries), np.iinfo(np.int64).max)

    def visit(node: Node, rows: np.ndarray) -> None:
        open_ = np.ones((len(rows), len(node.splits)), bool)
        for i, split in enumerate(node.splits):
            at = np.flatnonzero(open_[:, i])
            here = rows[at]
            squared = squared_distances(queries[here], entries[split])
            better = (squared < error[here]) | ((squared == error[here]) & (split < best[here]))
            best[here[better]], error[here[better]] = split, squared[better]
            distance, radius = np.sqrt(squared)[:, None], np.sqrt(error[here])[:, None] * (1 + SLACK)
            open_[at] &= (distance * (1 - SLACK) - radius <= node.highest[i]) & (distance * (1 + SLACK) + radius >= node.lowest[i])
        for j, child in enumerate(node.children):
            if child is not None and open_[:, j].any():
                visit(child, rows[open_[:, j]])

    if len(queries):
        visit(tree, np.arange(len(queries)))
    return best, error
