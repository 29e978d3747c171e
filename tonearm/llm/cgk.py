"""Locality-sensitive hashing for edit distance (Chakraborty, Goldenberg and Koucký, 2016).

The CGK embedding is a random walk over a string. Each step emits the current symbol, and a random bit, fixed for that
step and symbol, decides whether to advance. After an edit, the walks over two strings diverge until they realign by
chance, and then stay aligned. A small edit distance therefore gives embeddings with a small Hamming distance, and a few
sampled steps form a signature that similar strings are likely to share.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from tonearm.llm.batches import sizes_to_offsets, even_slices, owners, ranges
from tonearm.session import ship_with_tasks

ship_with_tasks(__name__)

# Walks use the low five bits of each code point and read two symbols at a time.
ALPHABET_SIZE = 32
NUM_SYMBOL_PAIRS = ALPHABET_SIZE * ALPHABET_SIZE
# Walk state is packed into an int64: step * `NUM_SYMBOL_PAIRS` in the low bits, the partial signature in the high bits.
STEP_BITS = 22
STEP_MASK = (1 << STEP_BITS) - 1

NUM_TRIALS = 1000
# Calibration time is quadratic in trial length, so trials are capped at this many windows.
TRIAL_WINDOWS = 8
MAX_REPETITIONS = 2000
COLLISION_BATCH_SIZE = 1 << 20


@dataclass(frozen=True)
class RandomWalkHash:
    """Hash function for windows of `window` symbols that samples `samples` steps of a random walk."""

    window: int
    samples: int
    seed: int

    def __reduce__(self):
        return RandomWalkHash, (self.window, self.samples, self.seed)

    @cached_property
    def random_choices(self) -> tuple[np.ndarray, np.ndarray]:
        """Advance flags and signature increments (0 for unsampled steps), indexed by step and symbol."""
        rng = np.random.default_rng(self.seed)
        # A symbol takes two steps on average. Nearly every walk is still inside its window after this many steps.
        num_steps = 2 * self.window - math.isqrt(4 * self.window)
        increments = np.zeros((num_steps, ALPHABET_SIZE), np.int64)
        for step_range in np.array_split(
            np.arange(num_steps), min(self.samples, num_steps)
        ):
            increments[rng.choice(step_range)] = rng.integers(
                1, 1 << 64 - STEP_BITS, ALPHABET_SIZE
            )
        return rng.random((num_steps, ALPHABET_SIZE)) < 0.5, increments

    @cached_property
    def _changes(self) -> np.ndarray:
        """Lookup table of state deltas for consuming two symbols, indexed by step and symbol pair."""
        advances, increments = self.random_choices
        deltas = np.zeros((len(increments) + 1, ALPHABET_SIZE), np.int64)
        for step in reversed(range(len(increments))):
            deltas[step] = (
                (increments[step] << STEP_BITS)
                + NUM_SYMBOL_PAIRS
                + np.where(advances[step], 0, deltas[step + 1])
            )
        next_steps = (
            np.arange(len(deltas))[:, None] + (deltas & STEP_MASK) // NUM_SYMBOL_PAIRS
        )
        return (deltas[:, :, None] + deltas[next_steps]).ravel()

    def signatures(self, windows: np.ndarray) -> np.ndarray:
        """Compute a signature for each column from `cut_windows` without materializing the embeddings."""
        states, keys, deltas = np.zeros((3, windows.shape[1]), np.int64)
        for pairs in windows:
            np.bitwise_and(states, STEP_MASK, out=keys)
            keys += pairs
            states += self._changes.take(keys, out=deltas, mode="wrap")
        return states >> STEP_BITS


def cut_windows(code_points: np.ndarray, starts: np.ndarray, window: int) -> np.ndarray:
    """Return a matrix of windows, with one column per start offset and one row per symbol pair."""
    symbols = (code_points % ALPHABET_SIZE).astype(np.int16)
    pairs = symbols[:-1] * ALPHABET_SIZE + symbols[1:]
    return np.array(
        [pairs[offset:].take(starts) for offset in range(0, window, 2)], np.int64
    )


def calibrate_walks(
    length: int,
    window: int,
    stride: int,
    num_samples: int,
    num_edits: int,
    target_recall: float,
) -> list[RandomWalkHash]:
    """Return enough walks to reach `target_recall` on strings of `length` with `num_edits` random edits.

    The embedding's theoretical bounds are too loose to be useful, so recall is estimated on random strings.
    """
    rng = np.random.default_rng(0)
    texts = rng.integers(ALPHABET_SIZE, size=(NUM_TRIALS, length + 2 * stride))
    trials = np.arange(NUM_TRIALS)[:, None]
    columns = np.arange(texts.shape[1])
    edited = texts
    for _ in range(num_edits):
        # Shift the source index from the edit position onward: -1 inserts, 0 substitutes and 1 deletes.
        positions = stride + rng.integers(length, size=(NUM_TRIALS, 1))
        shifts = rng.integers(-1, 2, (NUM_TRIALS, 1))
        edited = edited[
            trials, (columns + shifts * (columns >= positions)) % len(columns)
        ]
        edited = np.where(
            (columns == positions) & (shifts < 1),
            rng.integers(ALPHABET_SIZE, size=(NUM_TRIALS, 1)),
            edited,
        )

    def extract_trial_windows(strings: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return cut_windows(
            strings.ravel(), (trials * len(columns) + starts).ravel(), window
        )

    index_windows = extract_trial_windows(
        texts, stride + np.arange(length - window + 1)
    )
    query_windows = extract_trial_windows(
        edited, trials % stride + np.arange(0, length + stride - window + 1, stride)
    )
    walks, found = [], np.zeros(NUM_TRIALS, bool)
    while (
        not walks
        or found.mean() - 2 * found.std() / math.sqrt(NUM_TRIALS) < target_recall
    ):
        if len(walks) == MAX_REPETITIONS:
            raise ValueError(
                f"{MAX_REPETITIONS} repetitions reach a recall of only {found.mean()}."
            )
        walks.append(walk := RandomWalkHash(window, num_samples, len(walks)))
        collisions = walk.signatures(index_windows).reshape(
            NUM_TRIALS, -1, 1
        ) == walk.signatures(query_windows).reshape(NUM_TRIALS, 1, -1)
        found |= collisions.any(axis=(1, 2))
    return walks


class _Buckets:
    """LSH table for one walk, mapping signatures to the positions of item windows."""

    def __init__(
        self, walk: RandomWalkHash, windows: np.ndarray, positions: np.ndarray
    ):
        signatures = walk.signatures(windows)
        order = np.argsort(signatures)
        self.walk = walk
        self.signatures = signatures[order]
        self.places = positions[order].astype(np.int32)
        # Prefilter that rejects most signatures without a binary search.
        self.occupied = np.zeros(8 << len(positions).bit_length(), bool)
        self.occupied[signatures & len(self.occupied) - 1] = True

    def collisions(
        self, windows: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield query window indices and the item positions that share their signature, in size-limited batches."""
        signatures = self.walk.signatures(windows)
        hits = np.flatnonzero(self.occupied.take(signatures & len(self.occupied) - 1))
        bucket_starts = np.searchsorted(self.signatures, signatures[hits])
        is_match = self.signatures.take(bucket_starts, mode="clip") == signatures[hits]
        hits = hits[is_match]
        bucket_starts = bucket_starts[is_match]
        bucket_sizes = (
            np.searchsorted(self.signatures, signatures[hits], side="right")
            - bucket_starts
        )
        for batch in even_slices(bucket_sizes, COLLISION_BATCH_SIZE):
            yield np.repeat(hits[batch], bucket_sizes[batch]), self.places[
                ranges(bucket_starts[batch], bucket_sizes[batch])
            ]


class WindowIndex:
    """LSH index for locating candidate near-duplicates of items within texts.

    Texts are hashed in windows with 50% overlap. The window size is the largest, up to `max_window`, for which every
    occurrence of the shortest item contains a full window. Items are hashed at every offset, so exact matches are
    never missed. Longer items have more windows and more chances to collide per walk, so they go into fewer tables.
    """

    def __init__(
        self,
        items: list[np.ndarray],
        edit_ratio: float,
        target_recall: float,
        max_window: int,
    ):
        lengths = np.array([len(item) for item in items])
        min_length = int(lengths.min())
        self.stride = 2 * min((min_length + 1) // 6, max_window // 4)
        self.window = 2 * self.stride
        self.bounds = sizes_to_offsets(lengths)

        window_counts = lengths - self.window + 1
        positions = ranges(self.bounds[:-1], window_counts)
        # In prose, about 1 in 10 symbols match by chance. This gives a false positive rate of 1 in 100,000 windows.
        num_samples = 5 + math.ceil(math.log10(len(positions)))
        # Matching any substring finds the item, so walks calibrated for a substring suffice for the whole item.
        trial_length = min(min_length, TRIAL_WINDOWS * self.window)
        walks = calibrate_walks(
            trial_length,
            self.window,
            self.stride,
            num_samples,
            math.ceil(edit_ratio * trial_length),
            target_recall,
        )
        # Misses in overlapping windows are correlated, so longer items get twice the collision chances the shortest needs.
        walks_needed = np.repeat(
            2 * len(walks) * window_counts.min() / window_counts, window_counts
        )
        windows = cut_windows(np.concatenate(items), positions, self.window)
        self.tables = [
            _Buckets(walk, windows[:, walks_needed > i], positions[walks_needed > i])
            for i, walk in enumerate(walks)
        ]

    def candidates(
        self, code_points: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Return candidates as (text index, item index, start offset in `code_points`), accurate to within one stride."""
        lengths = np.diff(offsets)
        window_counts = np.where(
            lengths >= self.window, (lengths - 1) // self.stride, 0
        )
        text_indices = owners(window_counts)
        window_indices = ranges(0, window_counts)
        starts = offsets[text_indices] + window_indices * self.stride
        windows = cut_windows(
            code_points,
            np.minimum(starts, offsets[text_indices + 1] - self.window),
            self.window,
        )
        candidate_keys = set()
        for table in self.tables:
            for hits, positions in table.collisions(windows):
                item_indices = np.searchsorted(self.bounds, positions, side="right") - 1
                first_windows = hits - np.minimum(
                    (positions - self.bounds[item_indices]) // self.stride,
                    window_indices[hits],
                )
                candidate_keys.update(
                    np.unique(first_windows * len(self.bounds) + item_indices).tolist()
                )
        first_windows, item_indices = np.divmod(
            np.array(sorted(candidate_keys), np.int64), len(self.bounds)
        )
        return zip(
            text_indices[first_windows].tolist(),
            item_indices.tolist(),
            starts[first_windows].tolist(),
        )
