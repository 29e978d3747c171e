"""Edit distance similarity join on names that avoids an all-pairs comparison.

Names are grouped into blocks, such as the titles of one artist. Small blocks are compared exhaustively. In large
blocks, each name is split into `MAX_EDITS + 1` segments. At least one segment must appear unchanged at nearly the same
position in any match, so an equi-join on segments finds it (Li, Deng, Wang and Feng, "Pass-Join", VLDB 2012). Both
strategies return exactly the names within `MAX_EDITS`. A character bitmask filter prunes most false positives before
the edit distance is computed.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonearm.operators.rows import with_columns_evaluated_once
from tonearm.operators.skew import bloom_prefilter
from tonearm.sources.scratch import materialize

MAX_EDITS = 5
SMALL_BLOCK_THRESHOLD = 100

# A name of at most `MAX_EDITS` characters may have no unchanged segment, so it is keyed by block and length only.
_HAS_SEGMENTS_SQL = f"is_cut AND size > {MAX_EDITS}"
_SEGMENT_NUMBERS_SQL = (
    f"explode(sequence(0, if({_HAS_SEGMENTS_SQL}, {MAX_EDITS}, 0))) AS piece_no"
)
_SEGMENT_START_SQL = f"int(piece_no * size DIV {MAX_EDITS + 1})"
_SEGMENT_WIDTH_SQL = (
    f"int((piece_no + 1) * size DIV {MAX_EDITS + 1}) - {_SEGMENT_START_SQL}"
)


def _segment_key_sql(name_col: str, shift: str = "0") -> str:
    segment = (
        f"substr({name_col}, {_SEGMENT_START_SQL} + {shift} + 1, {_SEGMENT_WIDTH_SQL})"
    )
    return f"if(is_cut, xxhash64(block, size, piece_no, {segment}), block) AS piece"


def _letters(name_col: str) -> Column:
    """Encode the first two occurrences of each of 32 character buckets as bits. One edit clears at most one bit."""

    def add_char(mask: Column, char: Column) -> Column:
        char_bit = F.call_function(
            "shiftleft", F.lit(1).cast("long"), F.ascii(char).bitwiseAND(31)
        )
        return mask.bitwiseOR(char_bit).bitwiseOR(
            F.shiftleft(mask.bitwiseAND(char_bit), 32)
        )

    return F.aggregate(
        F.array_remove(F.split(name_col, ""), ""), F.lit(0).cast("long"), add_char
    )


@dataclass(frozen=True)
class NameIndex:
    """Materialized inverted index: `cut_blocks` lists the segmented blocks and `pieces` maps segment keys to names."""

    cut_blocks: DataFrame
    pieces: DataFrame

    @classmethod
    def build(cls, names: DataFrame, small_block: int = SMALL_BLOCK_THRESHOLD) -> Self:
        """Index a DataFrame with columns `name`, `block` (a bigint blocking key) and `kind` (the block type)."""
        names = materialize(names.distinct())
        sizes = names.groupBy("block").count()
        large_blocks = materialize(
            sizes.filter(F.col("count") > small_block).selectExpr(
                "block", "true AS is_cut"
            )
        )
        segments = materialize(
            with_columns_evaluated_once(names, known_letters=_letters("name"))
            .join(large_blocks, "block", "left")
            .selectExpr("*", "length(name) AS size")
            .selectExpr("*", _SEGMENT_NUMBERS_SQL)
            .selectExpr("kind", "name", "known_letters", _segment_key_sql("name"))
        )
        return cls(large_blocks, segments)

    def near(
        self,
        queries: DataFrame,
        name_col: str,
        kind: str,
        block: Column,
        output_col: str,
    ) -> DataFrame:
        """Join deduplicated `queries` to the names in their block within `MAX_EDITS` of `name_col`, as `output_col`."""
        length_diff = f"(length({name_col}) - size)"
        edit_budget = f"({MAX_EDITS} - piece_no)"
        shifts = f"sequence(greatest(-piece_no, {length_diff} - {edit_budget}), least(piece_no, {length_diff} + {edit_budget}))"
        candidate_lengths = f"sequence(greatest(length({name_col}) - leeway, 0), length({name_col}) + leeway)"
        probes = (
            with_columns_evaluated_once(
                queries, block=block, letters=_letters(name_col)
            )
            .join(self.cut_blocks, "block", "left")
            .selectExpr("*", f"if(is_cut, {MAX_EDITS}, 0) AS leeway")
            .selectExpr("*", f"explode({candidate_lengths}) AS size")
            .selectExpr("*", _SEGMENT_NUMBERS_SQL)
            .selectExpr(
                "*", f"explode(if({_HAS_SEGMENTS_SQL}, {shifts}, array(0))) AS shift"
            )
            .selectExpr(
                *queries.columns, "letters", _segment_key_sql(name_col, "shift")
            )
        )
        index = self.pieces.filter(F.col("kind") == kind).selectExpr(
            "piece", "known_letters", f"name AS {output_col}"
        )
        lower_bound = "greatest(bit_count(letters & ~known_letters), bit_count(known_letters & ~letters))"
        # Prefilter the probes: each name generates about a hundred segment keys, most of which are not in the index.
        return (
            bloom_prefilter(probes, index, "piece")
            .join(index, "piece")
            .filter(
                f"{lower_bound} <= {MAX_EDITS} AND levenshtein({name_col}, {output_col}, {MAX_EDITS}) >= 0"
            )
            .select(*queries.columns, output_col)
            .distinct()
        )
