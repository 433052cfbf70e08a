"""Jaccard similarity comparison of two bounded-size groups of sets within a single task."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tillroll.llm.texts import owners

# Intersection sizes are computed by multiplying binary incidence matrices, this many token columns at a time.
_COLUMN_BATCH_SIZE = 2048


@dataclass(frozen=True)
class SetGroup:
    """A group of sets: IDs (``nodes``), full ``sizes``, duplicate counts (``copies``) and shared ``tokens``."""

    nodes: np.ndarray
    sizes: np.ndarray
    copies: np.ndarray
    tokens: np.ndarray
    owners: np.ndarray  # index of the set that each token belongs to

    @classmethod
    def of(cls, members: pa.StructArray) -> "SetGroup":
        """Build a group from a struct array with ``node``, ``size``, ``copies`` and ``tokens`` fields."""
        tokens = members.field("tokens")
        scalar_fields = (
            members.field(name).to_numpy() for name in ("node", "size", "copies")
        )
        return cls(
            *scalar_fields,
            tokens.flatten().to_numpy(),
            owners(tokens.offsets.to_numpy())
        )


def find_similar_pairs(
    queries: SetGroup, group: SetGroup, token_union: np.ndarray, min_percent: int
) -> np.ndarray:
    """Return a boolean query-by-member matrix of the pairs whose Jaccard similarity is at least ``min_percent``.

    ``token_union`` is the sorted union of the group's tokens. A query's overlap with it is an upper bound on the
    overlap with any member, so intersections are computed only for queries whose bound reaches the threshold.
    """
    columns = np.minimum(
        np.searchsorted(token_union, queries.tokens), len(token_union) - 1
    )
    in_union = token_union[columns] == queries.tokens
    upper_bounds = np.bincount(queries.owners[in_union], minlength=len(queries.nodes))
    is_candidate = 100 * upper_bounds >= min_percent * np.maximum(
        queries.sizes, group.sizes.min()
    )
    overlaps = np.zeros((len(queries.nodes), len(group.nodes)), np.int64)
    if is_candidate.any():
        token_mask = in_union & is_candidate[queries.owners]
        rows = (np.cumsum(is_candidate) - 1)[queries.owners[token_mask]]
        member_columns = np.searchsorted(token_union, group.tokens)
        for start in range(0, len(token_union), _COLUMN_BATCH_SIZE):
            width = min(_COLUMN_BATCH_SIZE, len(token_union) - start)
            left = _incidence(
                rows, columns[token_mask] - start, (is_candidate.sum(), width)
            )
            right = _incidence(
                group.owners, member_columns - start, (len(group.nodes), width)
            )
            overlaps[is_candidate] += (left @ right.T).astype(np.int64)
    return 100 * overlaps >= min_percent * (
        queries.sizes[:, None] + group.sizes - overlaps
    )


def find_component_roots(adjacency: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Label each row and column with the lowest row index in its connected component, or -1 if it has no edges."""
    row_roots = np.full(adjacency.shape[0], -1)
    column_roots = np.full(adjacency.shape[1], -1)
    for root in np.flatnonzero(adjacency.any(axis=1)):
        rows = [root] if row_roots[root] < 0 else []
        while len(rows):
            row_roots[rows] = root
            columns = np.flatnonzero(adjacency[rows].any(axis=0) & (column_roots < 0))
            column_roots[columns] = root
            rows = np.flatnonzero(adjacency[:, columns].any(axis=1) & (row_roots < 0))
    return row_roots, column_roots


def _incidence(
    rows: np.ndarray, columns: np.ndarray, shape: tuple[int, int]
) -> np.ndarray:
    matrix = np.zeros(shape, np.float32)
    in_range = (columns >= 0) & (columns < shape[1])
    matrix[rows[in_range], columns[in_range]] = 1
    return matrix
