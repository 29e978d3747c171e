"""Working on texts inside tasks, as flat arrays and in batches of bounded size."""

import pickle
import unicodedata
from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tonearm.llm.documents import text_or_empty
from tonearm.session import ship_with_tasks

ship_with_tasks(__name__)

BATCH_BYTES = 1 << 20
MAX_BROADCAST_BYTES = 256 << 20
SPACE = ord(" ")


def map_batches(
    rows: DataFrame,
    work: Callable[[pa.RecordBatch], Mapping[str, Any]],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """The columns that `work` makes of batches with about `batch_bytes` of `text`. It sees null texts as empty."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, batch_bytes):
            yield pa.RecordBatch.from_pydict(work(batch), arrow_schema)

    return rows.withColumn("text", text_or_empty()).mapInArrow(run, schema)


def rebatch_by_size(
    batches: Iterator[pa.RecordBatch], batch_bytes: int
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches that hold at most `batch_bytes` of `text` before their last row."""
    for batch in batches:
        for part in even_slices(
            pc.binary_length(batch["text"]).to_numpy(), batch_bytes
        ):
            yield batch[part]


def even_slices(sizes: np.ndarray, limit: int) -> list[slice]:
    """Consecutive slices whose sizes, but for the last of each, add up to less than `limit`."""
    firsts = np.flatnonzero(np.diff(sizes_to_offsets(sizes)[:-1] // limit, prepend=-1))
    return [
        slice(first, end) for first, end in pairwise([*firsts.tolist(), len(sizes)])
    ]


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each of some consecutive runs starts, and where the last one ends."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """The ranges with these starts and sizes, one after the other."""
    bounds = sizes_to_offsets(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def owners(sizes: np.ndarray) -> np.ndarray:
    """For each element of some consecutive runs, the number of its run."""
    return np.repeat(np.arange(len(sizes)), sizes)


def flat_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all strings or binary values without copying them, and each value's bounds."""
    _, offsets, data = (wide := values.cast(pa.large_binary())).buffers()
    bounds = np.frombuffer(offsets, np.int64, len(wide) + 1, 8 * wide.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The code points of all texts, each followed by a space, and their bounds, which include that space."""
    joined = " ".join([*texts.to_pylist(), ""])
    return np.frombuffer(joined.encode("utf-32-le"), "<u4"), sizes_to_offsets(
        pc.utf8_length(texts).to_numpy() + 1
    )


def to_normalized_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Like `code_points`, keeping only runs of letters, marks and digits, in lower case and each with one space."""
    points, bounds = code_points(texts)
    counts = np.bincount(points)
    table = np.full(len(counts), SPACE, "<u4")
    for char in map(chr, np.flatnonzero(counts)):
        if unicodedata.category(char)[0] in "LMN":
            table[ord(char)] = ord(char.lower()[0])
    points = table.take(points)
    in_word = points != SPACE
    kept = in_word | np.roll(in_word, 1)
    return points[kept], bounds - np.searchsorted(np.flatnonzero(~kept), bounds)


def from_code_points(points: np.ndarray) -> str:
    """The text with these code points."""
    return points.tobytes().decode("utf-32-le")


class _PickledValue:
    """Unpickles as the value it was made of, even in workers that cannot import this package."""

    def __init__(self, value: Any):
        self.pickled = cloudpickle.dumps(value)

    def __reduce__(self):
        return pickle.loads, (self.pickled,)


def broadcast(spark: SparkSession, value: Any) -> Broadcast:
    """Send a model or an index to every executor once, for use inside tasks. One that is too large is refused."""
    packed = _PickledValue(value)
    if len(packed.pickled) > MAX_BROADCAST_BYTES:
        raise ValueError(
            f"A {type(value).__name__} of {len(packed.pickled)} bytes is too large to broadcast."
        )
    return spark.sparkContext.broadcast(packed)
