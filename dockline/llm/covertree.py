"""Pairs of close unit vectors from two cover trees that are descended together."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

#: Nodes of so few points are compared directly.
LEAF = 64


@dataclass
class Node:
    """Points (row numbers) within ``radius`` of the ``centre``."""

    centre: np.ndarray
    radius: float
    points: np.ndarray
    children: list[Node] = field(default_factory=list)


def distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Euclidean distances between the unit vectors of ``a`` and ``b``."""
    return np.sqrt(np.maximum(2 - 2 * (a @ b.T), 0))


def cover_tree(vectors: np.ndarray, near: float, points: np.ndarray | None = None, reach: float = 2.0) -> Node:
    """A tree whose nodes on each level lie within half the radius of the level above.

    Nodes narrower than ``near``, the distance that is asked for, are not split further.
    """
    points = np.arange(len(vectors)) if points is None else points
    centre = vectors[points[0]]
    radius = float(distance(vectors[points], centre[None]).max())
    node = Node(centre, radius, points)
    if len(points) > LEAF and radius > near:
        reach = min(reach, radius) / 2
        rest = points
        while len(rest):
            inside = distance(vectors[rest], vectors[rest[:1]])[:, 0] <= reach
            inside[0] = True
            node.children.append(cover_tree(vectors, near, rest[inside], reach))
            rest = rest[~inside]
    return node


def close_pairs(a: np.ndarray, b: np.ndarray, min_cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers (in ``a``, in ``b``) of all pairs of unit vectors with ``min_cosine`` or more.

    A pair of nodes is dropped when their centres are farther apart than both radii and the
    distance asked for together, as no pair of their points can then be close enough.
    """
    if not len(a) or not len(b):
        return np.zeros(0, int), np.zeros(0, int)
    near = float(np.sqrt(2 - 2 * min_cosine))
    left = cover_tree(a, near)
    open_pairs = [(left, left if b is a else cover_tree(b, near))]
    found: list[tuple[np.ndarray, np.ndarray]] = []
    while open_pairs:
        x, y = open_pairs.pop()
        if not x.children and not y.children:
            i, j = np.nonzero(a[x.points] @ b[y.points].T >= min_cosine)
            found.append((x.points[i], y.points[j]))
            continue
        xs, ys = x.children or [x], y.children or [y]
        apart = distance(np.array([n.centre for n in xs]), np.array([n.centre for n in ys]))
        reach = np.add.outer([n.radius for n in xs], [n.radius for n in ys]) + near + 1e-7
        open_pairs += [(xs[i], ys[j]) for i, j in zip(*np.nonzero(apart <= reach))]
    return np.concatenate([i for i, _ in found] or [[]]).astype(int), np.concatenate([j for _, j in found] or [[]]).astype(int)
