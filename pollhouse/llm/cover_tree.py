"""Cover trees and dual-tree maximum inner product search.

Based on Beygelzimer, Kakade and Langford, "Cover Trees for Nearest Neighbor" (2006), and Curtin and
Ram, "Dual-Tree Fast Exact Max-Kernel Search" (2014). Node pairs are visited in tiles so that their
centres can be scored with a single matrix multiplication.
"""

from dataclasses import dataclass

import numpy as np

from pollhouse.llm.arrays import lengths_to_offsets, parent_indices, concat_ranges

# Factor by which the covering radius shrinks per level. In high dimensions, 2 gives a flat tree.
EXPANSION = 1.3

_TILE_ROWS = 64
# Widen bounds by this fraction of the maximum possible score to absorb rounding error in the radii.
_TOLERANCE = 1e-6
_TINY = np.finfo(float).tiny


@dataclass(frozen=True)
class CoverTree:
    """Array-backed cover tree.

    Node `n` covers `points[start[n]:stop[n]]`, all within `radius[n]` of its centre, the first
    point. Node 0 is the root. A node's first child shares its centre. Child centres are more than
    `radius / EXPANSION` apart, and no child radius exceeds that value. A leaf holds one point and
    is stored as its own only child. `reach` is the maximum norm in a node's subtree.
    """

    ids: np.ndarray
    points: np.ndarray
    norms: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    radius: np.ndarray
    reach: np.ndarray
    first_child: np.ndarray
    n_children: np.ndarray

    def is_leaf(self, nodes: np.ndarray) -> np.ndarray:
        return self.n_children[nodes] == 1

    def opening(self, nodes: np.ndarray) -> np.ndarray:
        """Return an upper bound on the angle between each node's centre and any point it covers."""
        radius = self.radius[nodes]
        norm = self.norms[self.start[nodes]]
        sine = np.divide(radius, norm, out=np.ones(len(nodes)), where=radius < norm)
        return np.where(sine < 1 - _TOLERANCE**0.5, np.arcsin(sine), np.pi)

    def children(
        self, nodes: np.ndarray, min_radius: float = 0.0
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the children, their parents' indices in `nodes`, and a mask of new centres.

        Nodes with a radius below `min_radius` are returned in place of their children.
        """
        should_split = self.radius[nodes] >= min_radius
        counts = np.where(should_split, self.n_children[nodes], 1)
        children = concat_ranges(
            np.where(should_split, self.first_child[nodes], nodes), counts
        )
        parents = parent_indices(counts)
        return children, parents, self.start[children] != self.start[nodes[parents]]


def build_cover_tree(ids: np.ndarray, points: np.ndarray) -> CoverTree:
    squared_norms = np.einsum("ij,ij->i", points, points)
    order = np.arange(len(points))
    centre_distances = _compute_distances(points, squared_norms, 0)
    max_nodes = 2 * len(points)
    start = np.zeros(max_nodes, int)
    stop = np.ones(max_nodes, int)
    radius = np.zeros(max_nodes)
    first_child = np.arange(max_nodes)
    n_children = np.ones(max_nodes, int)
    stop[0], radius[0] = len(points), centre_distances.max()

    n_nodes, stack = 1, [0] if len(points) > 1 else []
    while stack:
        node = stack.pop()
        span = slice(start[node], stop[node])
        members = order[span]
        labels, distances = _select_centres(
            points[members], squared_norms[members], centre_distances[span]
        )
        child_order = np.lexsort([distances, labels])
        order[span], centre_distances[span] = members[child_order], np.maximum(
            distances[child_order], 0
        )

        offsets = start[node] + lengths_to_offsets(np.bincount(labels))
        children = np.arange(n_nodes, n_nodes + len(offsets) - 1)
        start[children], stop[children], radius[children] = (
            offsets[:-1],
            offsets[1:],
            centre_distances[offsets[1:] - 1],
        )
        first_child[node], n_children[node] = n_nodes, len(children)
        n_nodes += len(children)
        stack += children[np.diff(offsets) > 1].tolist()

    norms = np.sqrt(squared_norms[order])
    start = start[:n_nodes]
    stop = stop[:n_nodes]
    radius = radius[:n_nodes]
    max_norms = _reduce_spans(np.maximum, norms, start, stop)
    return CoverTree(
        ids[order],
        points[order],
        norms,
        start,
        stop,
        radius,
        max_norms,
        first_child,
        n_children,
    )


class DualTreeSearch:
    """Find the top `k` `scores` and `ids` for each query, breaking ties by smaller id.

    Rows follow the order of `queries.ids`. With fewer than `k` points, scores are padded with -inf.
    """

    def __init__(self, queries: CoverTree, data: CoverTree, k: int):
        self._queries = queries
        self._k = k
        self._largest_norm = 0.0
        self.scores = np.full((len(queries.ids), k), -np.inf)
        self.ids = np.zeros((len(queries.ids), k), np.int64)
        self.pairs_visited = 0
        self.add(data)

    def add(self, data: CoverTree) -> None:
        """Search another data tree, using the current scores as initial pruning thresholds."""
        self._data, self._largest_norm = data, max(self._largest_norm, data.reach[0])
        root = np.zeros(1, int)
        root_mask = np.ones((1, 1), bool)
        stack = [iter([(root, root, root_mask, root_mask)])]
        while stack:
            if tile := next(stack[-1], None):
                stack.append(self._descend(*self._visit(*tile)))
            else:
                stack.pop()

    def _visit(
        self,
        query_nodes: np.ndarray,
        data_nodes: np.ndarray,
        is_active: np.ndarray,
        is_new: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Score the centres of the active (query node, data node) pairs, then prune."""
        queries, data = self._queries, self._data
        rows = queries.start[query_nodes]
        columns = data.start[data_nodes]
        scores = queries.points[rows] @ data.points[columns].T
        self._offer(
            rows, data.ids[columns], np.where(is_active & is_new, scores, -np.inf)
        )
        self.pairs_visited += np.count_nonzero(is_active & is_new)

        is_active = is_active & ~(
            queries.is_leaf(query_nodes)[:, None] & data.is_leaf(data_nodes)
        )
        active_cols = is_active.any(0)
        data_nodes = data_nodes[active_cols]
        scores = scores[:, active_cols]
        is_active = is_active[:, active_cols]
        is_active &= (
            self._upper_bounds(query_nodes, data_nodes, scores)
            >= self._worst_kth(query_nodes)[:, None]
        )
        rows, columns = is_active.any(1), is_active.any(0)
        return query_nodes[rows], data_nodes[columns], is_active[rows][:, columns]

    def _descend(
        self, query_nodes: np.ndarray, data_nodes: np.ndarray, is_active: np.ndarray
    ):
        """Yield child tiles, splitting only data nodes at least as large as a tile's query nodes."""
        query_nodes, query_parents, is_new_query = self._queries.children(query_nodes)
        radii = self._queries.radius[query_nodes]
        radius_order = np.argsort(-radii, kind="stable")
        for offset in range(0, len(query_nodes), _TILE_ROWS):
            tile = radius_order[offset : offset + _TILE_ROWS]
            pair_mask = is_active[query_parents[tile]]
            active_cols = np.flatnonzero(pair_mask.any(0))
            children, parents, is_new_child = self._data.children(
                data_nodes[active_cols], radii[tile[0]]
            )
            is_new = is_new_query[tile, None] | is_new_child
            yield query_nodes[tile], children, pair_mask[
                :, active_cols[parents]
            ], is_new

    def _upper_bounds(
        self, query_nodes: np.ndarray, data_nodes: np.ndarray, scores: np.ndarray
    ) -> np.ndarray:
        """Return an upper bound on the scores within each (query node, data node) pair.

        Each bounding ball lies in a cone with its apex at the origin, so the radii bound both the
        distance of two points from their centres and the minimum angle between them.
        """
        queries, data = self._queries, self._data
        radius = queries.radius[query_nodes, None]
        max_norm = queries.reach[query_nodes, None]
        query_norm = queries.norms[queries.start[query_nodes], None]
        data_norm = data.norms[data.start[data_nodes]]
        ball_bound = scores + radius * data_norm + max_norm * data.radius[data_nodes]
        centre_angle = np.arccos(
            np.clip(scores / np.maximum(query_norm * data_norm, _TINY), -1, 1)
        )
        min_angle = np.maximum(
            centre_angle
            - queries.opening(query_nodes)[:, None]
            - data.opening(data_nodes),
            0,
        )
        max_score = max_norm * data.reach[data_nodes]
        return (
            np.minimum(ball_bound, max_score * np.maximum(np.cos(min_angle), 0))
            + _TOLERANCE * max_score
        )

    def _worst_kth(self, query_nodes: np.ndarray) -> np.ndarray:
        """Return a lower bound on the final kth score of every query in each node.

        Unvisited queries are bounded using the centre's top-k points, on which their scores differ
        from the centre's by at most the node radius times the maximum data norm.
        """
        start = self._queries.start[query_nodes]
        kth_scores = self.scores[:, -1]
        min_kth_scores = _reduce_spans(
            np.minimum, kth_scores, start, self._queries.stop[query_nodes]
        )
        radius = (
            self._queries.radius[query_nodes]
            + _TOLERANCE * self._queries.reach[query_nodes]
        )
        return np.maximum(
            min_kth_scores, kth_scores[start] - radius * self._largest_norm
        )

    def _offer(self, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        k = self._k
        thresholds = self.scores[rows, -1]
        if np.count_nonzero(scores > thresholds[:, None]) > k * len(rows):
            thresholds = np.maximum(thresholds, np.partition(scores, -k, axis=1)[:, -k])
        row, column = np.nonzero((scores >= thresholds[:, None]) & (scores > -np.inf))
        query_indices = np.concatenate([np.arange(len(rows)).repeat(k), row])
        candidate_scores = np.concatenate(
            [self.scores[rows].ravel(), scores[row, column]]
        )
        candidate_ids = np.concatenate([self.ids[rows].ravel(), ids[column]])
        order = np.lexsort([candidate_ids, -candidate_scores, query_indices])
        top_k = order[
            lengths_to_offsets(np.bincount(query_indices))[:-1, None] + np.arange(k)
        ]
        self.scores[rows], self.ids[rows] = (
            candidate_scores[top_k],
            candidate_ids[top_k],
        )


def _select_centres(
    points: np.ndarray, squared_norms: np.ndarray, centre_distances: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Select centres by farthest-first traversal until the next level's radius covers all points.

    Returns each point's centre label and distance to that centre (-1 for the centres themselves).
    """
    labels = np.zeros(len(points), int)
    distances = centre_distances.copy()
    radius = distances.max() / EXPANSION
    if radius == 0 or len(points) == 2:
        return np.arange(len(points)), np.full(len(points), -1.0)
    distances[0], n_centres = -1, 1
    while distances[farthest := distances.argmax()] > radius:
        new_distances = _compute_distances(points, squared_norms, farthest)
        new_distances[farthest] = -1
        labels[new_distances < distances] = n_centres
        np.minimum(distances, new_distances, out=distances)
        n_centres += 1
    return labels, distances


def _compute_distances(
    points: np.ndarray, squared_norms: np.ndarray, centre: int
) -> np.ndarray:
    distances = np.sqrt(
        np.maximum(
            squared_norms + squared_norms[centre] - 2 * (points @ points[centre]), 0
        )
    )
    distances[centre] = 0
    return distances


def _reduce_spans(
    ufunc: np.ufunc, values: np.ndarray, start: np.ndarray, stop: np.ndarray
):
    return ufunc.reduceat(np.append(values, 0), np.column_stack([start, stop]).ravel())[
        ::2
    ]
