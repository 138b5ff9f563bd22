"""Directed proximity graph for one shard, based on Subramanya et al., "DiskANN" (2019).

Points are inserted in batches, and every step is vectorized over the batch. Node 0 is the entry
point. Arrays of node ids use the number of points as a sentinel for empty slots.
"""

from dataclasses import dataclass

import numpy as np

from tallyhouse.llm.support.arrays import is_run_start

BATCH_SIZE = 256

# A beam entry is packed into one integer that sorts by distance. From high bits to low, it holds
# the squared distance, the node id and a flag marking the node as expanded.
_EXPANDED_FLAG = np.uint64(1)
_MAX_DISTANCE = 1e15


@dataclass(frozen=True)
class Graph:
    """Single-precision `points` and their outgoing adjacency lists (`neighbours`)."""

    points: np.ndarray
    neighbours: np.ndarray

    @classmethod
    def build(
        cls, points: np.ndarray, degree: int, beam_width: int, alpha: float
    ) -> "Graph":
        """Build a graph over distinct points, given with the entry point first and the rest shuffled.

        A greedy search finds candidate neighbours for each new point, and those kept by pruning
        get a reverse edge. Adjacency lists hold twice `degree` edges and are re-pruned on overflow.
        """
        num_points = len(points)
        graph = cls(points, np.full((num_points, 2 * degree), num_points, np.int32))
        inserted = 1
        while inserted < num_points:
            # Points in the same batch cannot find each other, so batch size scales with the graph.
            nodes = np.arange(
                inserted, min(num_points, inserted + min(BATCH_SIZE, 1 + inserted // 8))
            )
            _, visited = graph.search(points[nodes], beam_width)
            graph._link(nodes, graph._prune(nodes, visited, degree, alpha))
            graph._link_back(nodes, degree, alpha)
            inserted += len(nodes)
        return graph._connected()

    def search(
        self, queries: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Beam search from the entry point, returning each query's nearest and expanded nodes."""
        sentinel = len(self.points)
        query_indices = np.arange(len(queries))
        seen = np.zeros((len(queries), sentinel + 1), bool)
        seen[:, [0, sentinel]] = True
        initial_nodes = np.full((len(queries), beam_width), sentinel)
        initial_nodes[:, 0] = 0
        beam = self._entries(queries, initial_nodes)
        active = query_indices
        visited = []
        while True:
            is_unexpanded = beam[active] & _EXPANDED_FLAG == 0
            is_active = is_unexpanded.any(axis=1)
            active = active[is_active]
            best = is_unexpanded[is_active].argmax(axis=1)
            if not len(active):
                return _decode_node_ids(beam), np.column_stack(visited)
            beam[active, best] |= _EXPANDED_FLAG
            visited.append(np.full(len(queries), sentinel))
            visited[-1][active] = _decode_node_ids(beam[active, best])
            adjacent = self.neighbours[visited[-1][active]]
            unseen = np.where(seen[active[:, None], adjacent], sentinel, adjacent)
            seen[active[:, None], adjacent] = True
            merged = np.hstack([beam[active], self._entries(queries[active], unseen)])
            beam[active] = np.sort(merged, axis=1)[:, :beam_width]

    def _entries(self, origins: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Encode each origin's row of nodes as beam entries.

        Empty slots get an infinite distance and are marked as expanded.
        """
        is_empty = nodes == len(self.points)
        row, column = np.nonzero(~is_empty)
        deltas = self.points.take(nodes[row, column], axis=0)
        deltas -= origins.take(row, axis=0)
        sq_distances = np.full(nodes.shape, np.inf, np.float32)
        sq_distances[row, column] = np.einsum("ij,ij->i", deltas, deltas)
        bits = sq_distances.view(np.uint32).astype(np.uint64)
        return (
            bits << np.uint64(32) | nodes.astype(np.uint64) << np.uint64(1) | is_empty
        )

    def _prune(
        self, nodes: np.ndarray, candidates: np.ndarray, degree: int, alpha: float
    ) -> np.ndarray:
        """Select up to `degree` directionally diverse neighbours per node by robust pruning.

        Candidates are taken nearest first, skipping any that is closer to a selected neighbour
        than to the node. A second pass fills the remaining slots, skipping only candidates that
        are at least `alpha` times closer to a selected neighbour.
        """
        sentinel = len(self.points)
        rows = np.arange(len(nodes))
        candidates = _decode_node_ids(
            np.sort(self._entries(self.points[nodes], candidates), axis=1)
        )
        deltas = (
            self.points.take(candidates, axis=0, mode="clip") - self.points[nodes, None]
        )
        gram = deltas @ deltas.transpose(0, 2, 1).copy()
        sq_distances = np.einsum("ijj->ij", gram)
        is_available = (candidates != sentinel) & (candidates != nodes[:, None])
        sq_to_selected = np.full(candidates.shape, np.inf, np.float32)
        selected = np.full((len(nodes), degree), sentinel)
        num_selected = np.zeros(len(nodes), int)
        for relaxation in (1.0, alpha**2):
            while True:
                eligible = is_available & (relaxation * sq_to_selected > sq_distances)
                active = rows[eligible.any(axis=1) & (num_selected < degree)]
                if not len(active):
                    break
                best = eligible[active].argmax(axis=1)
                selected[active, num_selected[active]] = candidates[active, best]
                num_selected[active] += 1
                is_available[active, best] = False
                sq_sums = sq_distances[active] + sq_distances[active, best, None]
                sq_to_selected[active] = np.minimum(
                    sq_to_selected[active], sq_sums - 2 * gram[active, best]
                )
        return selected

    def _link(self, nodes: np.ndarray, targets: np.ndarray) -> None:
        self.neighbours[nodes] = len(self.points)
        self.neighbours[nodes, : targets.shape[1]] = targets

    def _link_back(self, nodes: np.ndarray, degree: int, alpha: float) -> None:
        sentinel = len(self.points)
        capacity = self.neighbours.shape[1]
        row, column = np.nonzero(self.neighbours[nodes] != sentinel)
        targets = self.neighbours[nodes[row], column]
        target_order = np.argsort(targets, kind="stable")
        targets = targets[target_order]
        sources = nodes[row][target_order]
        is_group_start = is_run_start(targets)
        group_ids = np.cumsum(is_group_start) - 1
        positions = np.arange(len(targets)) - np.flatnonzero(is_group_start)[group_ids]
        incoming = np.full((group_ids[-1] + 1, positions.max() + 1), sentinel)
        incoming[group_ids, positions] = sources
        targets = targets[is_group_start]
        merged = np.sort(np.hstack([self.neighbours[targets], incoming]), axis=1)
        self.neighbours[targets] = merged[:, :capacity]
        overflowing = np.flatnonzero(merged[:, capacity] != sentinel)
        for start in range(0, len(overflowing), BATCH_SIZE):
            batch = overflowing[start : start + BATCH_SIZE]
            self._link(
                targets[batch],
                self._prune(targets[batch], merged[batch], degree, alpha),
            )

    def _connected(self) -> "Graph":
        """Return a graph with edges added so that every node is reachable from the entry point."""
        num_points = len(self.points)
        neighbours = np.column_stack(
            [self.neighbours, np.full(num_points, num_points, np.int32)]
        )
        reached = np.append(np.zeros(num_points, bool), True)
        frontier = np.array([0])
        while True:
            while len(frontier):
                reached[frontier] = True
                frontier = np.unique(neighbours[frontier])
                frontier = frontier[~reached[frontier]]
            if reached.all():
                return Graph(self.points, neighbours)
            unreachable = reached.argmin()
            candidates = np.flatnonzero(
                reached[:-1] & (neighbours[:, -1] == num_points)
            )
            nearest = (
                np.square(self.points[candidates] - self.points[unreachable])
                .sum(axis=1)
                .argmin()
            )
            neighbours[candidates[nearest], -1], frontier = unreachable, np.array(
                [unreachable]
            )


@dataclass(frozen=True)
class Frame:
    """Centring and scaling parameters that normalize a shard's vectors for single precision."""

    centre: np.ndarray
    scale: float

    @classmethod
    def of(cls, vectors: np.ndarray) -> "Frame":
        """Fit using medians, so that a few outliers do not cost the other vectors precision."""
        centre = np.median(vectors, axis=0)
        return cls(
            centre, float(np.median(np.abs(vectors - centre).max(axis=1))) or 1.0
        )

    def points(self, vectors: np.ndarray) -> np.ndarray:
        """Centre, scale and clip `vectors`, returning float32 points for the graph."""
        return (
            ((vectors - self.centre) / self.scale)
            .clip(-_MAX_DISTANCE, _MAX_DISTANCE)
            .astype(np.float32)
        )


def _decode_node_ids(entries: np.ndarray) -> np.ndarray:
    return (entries.astype(np.uint32) >> 1).astype(np.int64)
