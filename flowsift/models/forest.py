"""A trained random forest that classifies flows as benign or attack, stored as a table of nodes."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from flowsift.errors import InvalidBundleError

# The default settings produce at most 4 million nodes: 100 trees of 20,000 leaves.
MAX_NODES = 5_000_000


class _NodeArrays(NamedTuple):
    """Node attributes indexed by table position. A leaf's column and a missing child are -1."""

    roots: np.ndarray
    column: np.ndarray
    split_value: np.ndarray
    left: np.ndarray
    right: np.ndarray
    vote: np.ndarray


@dataclass(frozen=True, eq=False)
class Forest:
    """Decision trees over scaled features, as a table with one row per node.

    A flow starts at node 0 of each `tree_no` and goes to `left_no` if its `feature` is at most
    `split_value`, else to `right_no`. A leaf has no feature and predicts its share of attack rows.

    Incomplete splits are tolerated so that live scoring can continue: flows go right if the split
    value is missing, and a node is treated as a leaf if the selected child is missing.
    """

    nodes: pa.Table
    features: tuple[str, ...]

    @property
    def tree_count(self) -> int:
        """The number of trees."""
        return len(self._routing.roots)

    @property
    def incomplete_splits(self) -> int:
        """The number of nodes that have a feature but lack the split value or a child."""
        _, column, split_value, left, right, _ = self._routing
        return int(
            ((column >= 0) & (np.isnan(split_value) | (left < 0) | (right < 0))).sum()
        )

    def check_shape(self, features: Sequence[str]) -> None:
        """Raise if the forest is empty, malformed or was trained on a different feature list."""
        if tuple(features) != self.features or not self.tree_count:
            raise InvalidBundleError(
                "The forest is empty or has another feature order."
            )

    def attack_probability(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's attack probability, averaged over all trees."""
        total = np.zeros(len(rows))
        for terminal_nodes in self._stops(rows):
            total += self._routing.vote[terminal_nodes]
        return total / self.tree_count

    def contributions(self, rows: np.ndarray) -> np.ndarray:
        """Return each feature's contribution to each row's attack probability.

        A row's contributions sum to its probability minus the mean prediction of the root nodes.
        """
        _, column, _, left, right, vote = self._routing
        # Missing children (index -1) write to the extra slot at the end.
        parent = np.full(len(vote) + 1, -1)
        parent[left] = parent[right] = np.arange(len(vote))
        totals = np.zeros(rows.shape)
        for nodes in self._stops(rows):
            row_idx = np.arange(len(rows))
            while (has_parent := parent[nodes] >= 0).any():
                row_idx = row_idx[has_parent]
                children = nodes[has_parent]
                nodes = parent[children]
                totals[row_idx, column[nodes]] += vote[children] - vote[nodes]
        return totals / self.tree_count

    def _stops(self, rows: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each row's terminal node, one tree at a time. Splits are vectorised over rows."""
        roots, column, split_value, left, right, _ = map(memoryview, self._routing)
        columns = list(np.ascontiguousarray(rows.T))
        all_rows = np.arange(len(rows))
        for root in roots:
            terminal_nodes = np.empty_like(all_rows)
            stack = [(root, root, all_rows)]
            while stack:
                parent, node, row_idx = stack.pop()
                if node < 0:
                    terminal_nodes[row_idx] = parent
                elif column[node] < 0:
                    terminal_nodes[row_idx] = node
                elif len(row_idx):
                    goes_left = columns[column[node]].take(row_idx) <= split_value[node]
                    stack.append((node, left[node], row_idx.compress(goes_left)))
                    stack.append((node, right[node], row_idx.compress(~goes_left)))
            yield terminal_nodes

    @cached_property
    def _routing(self) -> _NodeArrays:
        nodes = self.nodes.sort_by([("tree_no", "ascending"), ("node_no", "ascending")])
        is_split = nodes["feature"].is_valid().to_numpy()
        column = (
            pc.index_in(nodes["feature"], pa.array(self.features))
            .fill_null(-1)
            .to_numpy()
        )
        if (is_split & (column < 0)).any():
            raise InvalidBundleError(
                "The forest splits on a feature that the scaler lacks."
            )

        tree_keys = nodes["tree_no"].to_numpy().astype(np.int64) << 32
        keys = tree_keys + nodes["node_no"].to_numpy()
        roots = _find_positions(keys, np.unique(tree_keys))
        children = np.full((2, len(keys)), -1)
        if (roots < 0).any():
            raise InvalidBundleError("A tree of the forest lacks its root.")
        for side, child_ids in zip(children, (nodes["left_no"], nodes["right_no"])):
            has_child = is_split & child_ids.is_valid().to_numpy()
            side[has_child] = _find_positions(
                keys, tree_keys[has_child] + child_ids.filter(has_child).to_numpy()
            )
        referenced = np.concatenate([roots, children[children >= 0]])
        if len(np.unique(referenced)) < len(referenced):
            raise InvalidBundleError("The forest has a node that is entered twice.")

        benign = nodes["benign_rows"].to_numpy()
        attack = nodes["attack_rows"].to_numpy()
        split_value = nodes["split_value"].to_numpy()
        return _NodeArrays(
            roots, column, split_value, *children, attack / (benign + attack)
        )


def _find_positions(sorted_keys: np.ndarray, targets: np.ndarray) -> np.ndarray:
    return np.where(
        np.isin(targets, sorted_keys), np.searchsorted(sorted_keys, targets), -1
    )
