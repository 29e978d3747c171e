"""DataFrame helpers for deduplication by key, upserts and unions."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonearm.operators.skew import lookup, bloom_prefilter, skew_safe_semi_join


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. All inputs must have the same columns."""
    return reduce(DataFrame.unionByName, dfs)


def union_with_label(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames, prepending a `label_col` column that identifies each row's source."""
    return union_all(
        df.select(F.lit(label).alias(label_col), "*") for label, df in dfs.items()
    )


def first_by(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the row with the smallest `order` per key. Partial aggregation reduces hot keys before the shuffle."""
    return _deduplicate_by_key(df, keys, order, F.min_by)


def last_by(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the row with the largest `order` per key."""
    return _deduplicate_by_key(df, keys, order, F.max_by)


def _deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], agg_func
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in keys]
    deduplicated = df.groupBy(*keys).agg(
        agg_func(F.struct(*value_cols), F.struct(*order)).alias("_row")
    )
    return deduplicated.selectExpr(
        *(f"`{name}`" if name in keys else f"_row.`{name}`" for name in df.columns)
    )


def upsert(target: DataFrame, updates: DataFrame, keys: list[str]) -> DataFrame:
    """Upsert `updates` into `target`, replacing rows with matching keys and inserting the rest."""
    return (
        target.join(updates, keys, "left_anti")
        .unionByName(updates)
        .select(*target.columns)
    )


def filter_new_rows(batch: DataFrame, target: DataFrame, keys: list[str]) -> DataFrame:
    """Return the rows of `batch` whose key is not in the much larger `target` table.

    A Bloom filter on the batch's keys prunes `target` during the scan, so little is shuffled even for a large batch.
    """
    existing_keys = skew_safe_semi_join(
        bloom_prefilter(target.select(*keys), batch, *keys), batch, *keys
    ).distinct()
    return lookup(batch, existing_keys, keys, "left_anti").select(*batch.columns)


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns through a generator so the optimizer cannot duplicate them in downstream filters."""
    return df.select(
        "*",
        F.inline(
            F.array(F.struct(*(value.alias(name) for name, value in columns.items())))
        ),
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with the total `row_count` and the column's `null_count` and exact `distinct_count`."""
    profile_exprs = (
        f"struct('{name}' AS column_name, count(*) AS row_count, count(*) - count(`{name}`) AS null_count,"
        f" count(DISTINCT `{name}`) AS distinct_count)"
        for name in df.columns
    )
    return df.selectExpr(f"array({', '.join(profile_exprs)}) AS profiles").selectExpr(
        "inline(profiles)"
    )
