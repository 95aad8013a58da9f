"""Cover trees over the rows of a matrix, and a search that descends two of them together."""

from __future__ import annotations

import numpy as np

#: Rows below which a node is not divided, and the most children of a node.
LEAF, CHILDREN = 64, 16

#: Rows of the data that a group of queries is scored against at a time.
_CHUNK = 2048


def norms(x: np.ndarray) -> np.ndarray:
    """The rows' lengths."""
    return np.sqrt(np.square(x, dtype=np.float64).sum(axis=1))


def spread(x: np.ndarray, most: int, ratio: float = 0.0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Picks rows far from each other: the first one, then always the one farthest from all picked.

    Ends at ``most`` rows, or when every row lies within ``ratio`` times the
    first distance of a picked one. Picked rows are then at least that far
    apart. Returns them, each row's nearest one and its distance.
    """
    picked = [0]
    nearest, distance = np.zeros(len(x), np.int64), norms(x - x[0])
    enough = ratio * distance.max()
    while len(picked) < most:
        far = int(distance.argmax())
        if distance[far] <= enough:
            break
        new = norms(x - x[far])
        closer = new < distance
        nearest[closer], distance[closer] = len(picked), new[closer]
        picked.append(far)
    return np.array(picked), nearest, distance


class CoverTree:
    """A tree whose nodes each cover a stretch of ``order`` around one of its rows.

    A node's children halve its radius, or are the ``CHILDREN`` rows farthest
    from each other if these don't suffice.
    """

    def __init__(self, x: np.ndarray) -> None:
        self.order = np.arange(len(x))
        centres, radii, stretches, children = [0], [float(norms(x - x[0]).max())], [(0, len(x))], []
        at = 0
        while at < len(centres):
            start, end = stretches[at]
            below = (0, 0)
            if end - start > LEAF and radii[at] > 0:
                own = self.order[start:end]
                # The centre comes first, so that it is a child's centre again.
                own = np.concatenate([[centres[at]], own[own != centres[at]]])
                picked, nearest, distance = spread(x[own], CHILDREN, 0.5)
                by_child = np.argsort(nearest, kind="stable")
                self.order[start:end] = own[by_child]
                edges = np.searchsorted(nearest[by_child], np.arange(len(picked) + 1))
                below = (len(centres), len(picked))
                centres += own[picked].tolist()
                radii += np.maximum.reduceat(distance[by_child], edges[:-1]).tolist()
                stretches += [(start + a, start + b) for a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True)]
            children.append(below)
            at += 1
        self.centres = x[centres].astype(np.float64)
        self.lengths, self.radii = norms(self.centres), np.array(radii)
        self.stretches, self.children = np.array(stretches), np.array(children)

    def expand(self, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nodes' children, and which entry each comes from; a leaf stands for itself."""
        first, n = self.children[nodes].T
        repeats = np.maximum(n, 1)
        source = np.repeat(np.arange(len(nodes)), repeats)
        within = np.arange(len(source)) - np.repeat(np.cumsum(repeats) - repeats, repeats)
        return np.where(n[source] > 0, first[source] + within, nodes[source]), source


def best_products(
    queries: np.ndarray, query_ids: np.ndarray, least: np.ndarray, data: np.ndarray, ids: np.ndarray, tree: CoverTree, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The rows of ``data`` that can be among each query's ``k`` largest inner products.

    Nodes of a tree over the queries meet those of ``tree``. A pair is dropped
    if the centres' product, raised by what both radii allow, stays below the
    worst kth score of the queries in the node. ``least`` has scores that
    are known to be reached. A query's own id is no match. Returns query
    numbers, row numbers and scores, ties with the kth score included.
    """
    own = CoverTree(queries)
    worst = np.array([least[own.order[a:b]].min() for a, b in own.stretches], np.float64)
    left, right = np.zeros(1, np.int64), np.zeros(1, np.int64)
    while True:
        bound = _bounds(own, left, tree, right)
        left, right, bound = (part[bound >= worst[left]] for part in (left, right, bound))
        if not (own.children[left, 1].any() or tree.children[right, 1].any()):
            break
        left, source = own.expand(left)
        right, again = tree.expand(right[source])
        left = left[again]
    by_leaf = np.lexsort((-bound, left))
    left, right, bound = left[by_leaf], right[by_leaf], bound[by_leaf]
    found = []
    for start, end in zip(*_stretches_of(left), strict=True):
        rows = own.order[slice(*own.stretches[left[start]])]
        found.append(_score(queries, query_ids, least, rows, data, ids, tree, right[start:end], bound[start:end], k))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, data.dtype)
    return tuple(np.concatenate(parts) for parts in zip(*found, strict=True))


def _stretches_of(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the stretches of equal values."""
    starts = np.flatnonzero(np.diff(values, prepend=-1))
    return starts, np.append(starts[1:], len(values))[: len(starts)]


def _bounds(own: CoverTree, left: np.ndarray, tree: CoverTree, right: np.ndarray) -> np.ndarray:
    """The largest inner product that rows of two nodes can have, for each pair of nodes."""
    products = np.einsum("ij,ij->i", own.centres[left], tree.centres[right])
    reach = own.lengths[left] * tree.radii[right] + own.radii[left] * (tree.lengths[right] + tree.radii[right])
    # Rounding must not hide a match.
    return products + reach + 1e-9 * (own.lengths[left] * tree.lengths[right] + reach) + 1e-6


def _score(queries, query_ids, least, rows, data, ids, tree, leaves, bound, k):
    """Scores the queries in ``rows`` against the leaves, those with the highest bounds first."""
    lowest = np.finfo(data.dtype).min if data.dtype.kind == "f" else np.iinfo(data.dtype).min
    best = np.full((len(rows), k), lowest, data.dtype)
    reached = least[rows]
    found, at = [], 0
    sizes = np.cumsum(np.diff(tree.stretches[leaves], axis=1)[:, 0])
    while at < len(leaves) and bound[at] >= reached.min():
        end = int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + _CHUNK)) + 1
        near = np.concatenate([tree.order[slice(*tree.stretches[leaf])] for leaf in leaves[at:end]])
        scores = queries[rows] @ data[near].T
        same = query_ids[rows][:, None] == ids[near]
        scores[same] = lowest
        best = np.partition(np.concatenate([best, scores], axis=1), -k, axis=1)[:, -k:]
        reached = np.maximum(reached, best[:, 0])
        query, row = np.nonzero((scores >= reached[:, None]) & ~same)
        found.append((rows[query], near[row], scores[query, row]))
        at = end
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, data.dtype)
    query, row, score = (np.concatenate(parts) for parts in zip(*found, strict=True))
    order = np.lexsort((ids[row], -score, query))
    starts, ends = _stretches_of(query[order])
    place = np.arange(len(order)) - np.repeat(starts, ends - starts)
    keep = order[place < k]
    return query[keep], row[keep], score[keep]
