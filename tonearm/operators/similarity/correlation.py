"""Per-task computation for user similarity: Pearson correlation between two bounded blocks of sparse vectors."""

from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tonearm.session import ship_with_tasks

NEIGHBOR_SCHEMA = "user_id bigint, other_user_id bigint, similarity double"
RANKING_SCALE = 10**9

_SCHEMA = pa.schema(
    {"user_id": pa.int64(), "other_user_id": pa.int64(), "similarity": pa.float64()}
)

# Use dense multiplication for a recording shared by more than this fraction of the blocks' user pairs.
_DENSE_FRACTION = 1 / 500
_DENSE_COLUMNS = 2048
_SPARSE_PRODUCTS = 4_000_000


def _entries(block: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Convert a block's vectors to COO format: parallel arrays of row index, recording and count."""
    rows = np.repeat(
        np.arange(len(block)), pc.list_value_length(block["items"]).to_numpy()
    )
    return (
        rows,
        pc.list_flatten(block["items"]).to_numpy(),
        pc.list_flatten(block["counts"]).to_numpy(),
    )


def _dense_matrix(
    height: int, width: int, rows: np.ndarray, columns: np.ndarray, values: np.ndarray
) -> np.ndarray:
    in_bounds = (columns >= 0) & (columns < width)
    matrix = np.zeros((height, width))
    matrix[rows[in_bounds], columns[in_bounds]] = values[in_bounds]
    return matrix


def _dot_products(left: pa.Table, right: pa.Table) -> np.ndarray:
    """Compute pairwise dot products: dense for popular recordings, to keep their cost fixed, and sparse otherwise."""
    (left_rows, left_items, left_counts), (right_rows, right_items, right_counts) = (
        _entries(left),
        _entries(right),
    )
    items, codes = np.unique(
        np.concatenate([left_items, right_items]), return_inverse=True
    )
    left_items, right_items = np.split(codes, [len(left_items)])
    right_user_counts = np.bincount(right_items, minlength=len(items))
    is_dense = np.bincount(
        left_items, minlength=len(items)
    ) * right_user_counts > _DENSE_FRACTION * len(left) * len(right)

    dots = np.zeros((len(left), len(right)))
    num_dense = is_dense.sum()
    dense_indices = np.where(is_dense, np.cumsum(is_dense) - 1, -1)
    for start in range(0, num_dense, _DENSE_COLUMNS):
        width = min(_DENSE_COLUMNS, num_dense - start)
        left_dense = _dense_matrix(
            len(left), width, left_rows, dense_indices[left_items] - start, left_counts
        )
        right_dense = _dense_matrix(
            len(right),
            width,
            right_rows,
            dense_indices[right_items] - start,
            right_counts,
        )
        dots += left_dense @ right_dense.T

    right_order = np.argsort(right_items)
    item_offsets = np.cumsum(right_user_counts) - right_user_counts
    match_counts = np.where(is_dense, 0, right_user_counts)[left_items]
    split_points = (
        np.flatnonzero(np.diff(np.cumsum(match_counts) // _SPARSE_PRODUCTS)) + 1
    )
    for chunk in np.split(np.arange(len(match_counts)), split_points):
        sizes = match_counts[chunk]
        left_indices = np.repeat(chunk, sizes)
        match_offsets = np.arange(len(left_indices)) - np.repeat(
            sizes.cumsum() - sizes, sizes
        )
        right_indices = right_order[
            item_offsets[left_items[left_indices]] + match_offsets
        ]
        flat_indices = left_rows[left_indices] * len(right) + right_rows[right_indices]
        np.add.at(
            dots.reshape(-1),
            flat_indices,
            left_counts[left_indices] * right_counts[right_indices],
        )
    return dots


def _contenders(
    similarity: np.ndarray,
    users: pa.Table,
    other_users: pa.Table,
    top_scores: np.ndarray,
) -> pa.Table:
    """Return the pairs in each user's running top k, including possible ties. Updates `top_scores` in place."""
    k = top_scores.shape[1]
    merged = np.concatenate(
        [top_scores, similarity],
        axis=1,
        out=np.empty((len(users), k + len(other_users))),
    )
    merged.partition(-k)
    top_scores[:] = merged[:, -k:]
    rows, columns = np.nonzero(
        similarity >= np.maximum(top_scores[:, :1] - 1 / RANKING_SCALE, 0)
    )
    return pa.table(
        [
            users["user_id"].take(rows),
            other_users["user_id"].take(columns),
            similarity[rows, columns],
        ],
        _SCHEMA,
    )


def _correlations(left: pa.Table, right: pa.Table, recording_count: int) -> np.ndarray:
    """Compute the correlation matrix of two tiles, masking negative values and self-pairs with -1."""
    similarity = _dot_products(left, right)
    similarity *= recording_count
    similarity -= np.outer(left["total"], right["total"])
    similarity /= np.outer(left["deviation"], right["deviation"])
    similarity[
        (similarity < 0)
        | np.equal.outer(left["user_id"].to_numpy(), right["user_id"].to_numpy())
    ] = -1
    return similarity


def _top_k_per_user(candidates: pa.Table, k: int) -> pa.Table:
    """Deduplicate candidate pairs and return the top `k` for each user."""
    user_ids, other_user_ids, similarity = (
        column.to_numpy() for column in candidates.columns
    )
    order = np.lexsort(
        (other_user_ids, -np.floor(similarity * RANKING_SCALE + 0.5), user_ids)
    )
    is_duplicate = (np.diff(user_ids[order]) == 0) & (
        np.diff(other_user_ids[order]) == 0
    )
    order = np.delete(order, np.flatnonzero(is_duplicate))
    return candidates.take(
        order[
            np.arange(len(order)) - np.searchsorted(user_ids[order], user_ids[order])
            < k
        ]
    )


def _tiles(
    block: pa.Table, tile_size: int, k: int
) -> list[tuple[pa.Table, np.ndarray]]:
    """Split a block into tiles, each with a buffer for its users' top `k` similarities."""
    tiles = (block.slice(start, tile_size) for start in range(0, len(block), tile_size))
    return [(tile, np.zeros((len(tile), k))) for tile in tiles]


def correlate(
    left: pa.Table, right: pa.Table, recording_count: int, k: int, tile_size: int
) -> pa.Table:
    """For each user in either block, return the `k` most correlated users in the other, computed tile by tile."""
    candidates = [_SCHEMA.empty_table()]
    for (left_tile, left_top_scores), (right_tile, right_top_scores) in product(
        _tiles(left, tile_size, k), _tiles(right, tile_size, k)
    ):
        similarity = _correlations(left_tile, right_tile, recording_count)
        candidates.append(
            _contenders(similarity, left_tile, right_tile, left_top_scores)
        )
        candidates.append(
            _contenders(similarity.T, right_tile, left_tile, right_top_scores)
        )
        if sum(map(len, candidates)) > 3 * k * (len(left) + len(right)):
            candidates = [_top_k_per_user(pa.concat_tables(candidates), k)]
    return _top_k_per_user(pa.concat_tables(candidates), k)


ship_with_tasks(__name__)
