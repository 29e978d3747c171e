"""Bucketing of 64-bit fingerprints for Hamming distance search, using only DataFrame functions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonearm.operators.rows import union_all
from tonearm.sources.scratch import materialize

FINGERPRINT_BITS = 64


def hamming_distance(left: Column, right: Column) -> Column:
    """Count the bits that differ between two fingerprints."""
    return F.bit_count(left.bitwiseXOR(right))


def pigeonhole_cells(
    fingerprints: DataFrame, max_distance: int, max_cell_size: int
) -> DataFrame:
    """Replicate each row of a materialized table of distinct `fingerprint` values into several `cell` buckets.

    Any two fingerprints within `max_distance` bits share a cell: by the pigeonhole principle, they match on at least
    one of `max_distance + 1` blocks. Cells with more than `max_cell_size` rows are split recursively on the remaining
    bits, as long as enough bits are left. This keeps cells small regardless of data size or skew without missing pairs.
    """
    if not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(f"max_distance must be from 0 to {FINGERPRINT_BITS - 1}.")
    columns = fingerprints.columns
    num_blocks = max_distance + 1
    remaining_bits = FINGERPRINT_BITS
    finalized_dfs = []
    df = fingerprints.withColumns({"cell": F.lit(0), "open": F.col("fingerprint")})
    while True:
        width = min(remaining_bits // num_blocks, FINGERPRINT_BITS // 2)
        remaining_bits -= width
        df = df.select(
            *columns,
            F.inline(
                F.array(
                    *(
                        _extract_bit_block(block * width, width)
                        for block in range(num_blocks)
                    )
                )
            ),
        )
        oversized_cells = materialize(
            df.groupBy("cell")
            .count()
            .filter(F.col("count") > max_cell_size)
            .select("cell")
        )
        if remaining_bits < num_blocks or oversized_cells.isEmpty():
            return union_all([*finalized_dfs, df]).select(*columns, "cell")
        finalized_dfs.append(df.join(oversized_cells, "cell", "left_anti"))
        df = materialize(df.join(oversized_cells, "cell", "left_semi"))


def _extract_bit_block(offset: int, width: int) -> Column:
    """Hash one block of the `open` bits into a new `cell`, and return it with the remaining bits packed together."""
    bits, low_mask = F.col("open"), (1 << offset) - 1
    block = F.shiftrightunsigned(bits, offset).bitwiseAND((1 << width) - 1)
    remaining_bits = bits.bitwiseAND(low_mask).bitwiseOR(
        F.shiftrightunsigned(bits, width).bitwiseAND(~low_mask)
    )
    return F.struct(
        F.xxhash64("cell", F.lit(offset), block).alias("cell"),
        remaining_bits.alias("open"),
    )
