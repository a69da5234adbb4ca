"""A lexicographic trie over subvectors, used to find their nearest codebook entries."""

import numpy as np

from dawnchorus.llm.vectors import upcast_for_distances

# Adjacent nodes are processed in batches of up to this many node-to-entry distances.
STEP_DISTANCES = 1 << 16


class SubvectorTrie:
    """A trie over an integer matrix, with one level per column and one leaf per distinct row.

    ``leaves`` holds the sorted distinct rows, ``weights`` their counts, and ``leaf_of`` the leaf
    index of each input row. Each level is stored as two arrays: node values and parent indices.
    """

    def __init__(self, parts: np.ndarray):
        order = np.lexsort(parts.T[::-1])
        sorted_rows = parts[order]
        is_new_prefix = np.ones(sorted_rows.shape, bool)
        is_new_prefix[1:] = np.logical_or.accumulate(
            sorted_rows[1:] != sorted_rows[:-1], axis=1
        )
        self._values = []
        self._parents = []
        node_ids = np.zeros(len(parts), np.int64)
        for column, is_new_node in zip(sorted_rows.T, is_new_prefix.T):
            self._values.append(column[is_new_node])
            self._parents.append(node_ids[is_new_node])
            node_ids = np.cumsum(is_new_node) - 1
        self.leaves = sorted_rows[is_new_prefix[:, -1]]
        self.weights = np.bincount(node_ids)
        self.leaf_of = np.empty_like(node_ids)
        self.leaf_of[order] = node_ids

    def nearest(self, codebook: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of each leaf's nearest codebook entry and the squared distance to it.

        Ties go to the lowest index. The traversal is depth first: each node adds its component's
        squared differences to its parent's partial distances, so a shared prefix is computed once
        and only the distances along the current path are kept in memory.
        """
        _, codebook = upcast_for_distances(self.leaves, codebook)
        codes = np.empty(len(self.leaves), np.int64)
        squared_errors = np.empty(len(self.leaves), codebook.dtype)
        batch_size = max(1, STEP_DISTANCES // len(codebook))
        codebook_columns = codebook.T.copy()
        stack = [
            (
                0,
                0,
                len(self._values[0]),
                np.zeros((1, len(codebook)), codebook.dtype),
                0,
            )
        ]
        while stack:
            depth, start, end, parent_distances, first_parent = stack.pop()
            stop = min(end, start + batch_size)
            if stop < end:
                stack.append((depth, stop, end, parent_distances, first_parent))
            values = self._values[depth][start:stop, None].astype(codebook.dtype)
            distances = (values - codebook_columns[depth]) ** 2
            distances += parent_distances[
                self._parents[depth][start:stop] - first_parent
            ]
            if depth + 1 < len(codebook_columns):
                child_range = self._parents[depth + 1].searchsorted([start, stop])
                stack.append((depth + 1, *child_range, distances, start))
            else:
                codes[start:stop] = best = distances.argmin(axis=1)
                squared_errors[start:stop] = distances[np.arange(stop - start), best]
        return codes, squared_errors
