"""Array column helpers. On read, null arrays are treated as empty and null elements are dropped."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def or_empty(values: Column | str) -> Column:
    """Replace a null array with an empty array."""
    return F.coalesce(values, F.array())


def elements(values: Column | str) -> Column:
    """Return the array's non-null elements, preserving order."""
    return or_empty(F.array_compact(values))


def filter_non_null_field(structs: str, field: str) -> Column:
    """Filter the named array column to the structs whose `field` is not null."""
    return or_empty(F.expr(f"filter({structs}, item -> item.{field} IS NOT NULL)"))


def collect_in_order(
    value: Column | str, *order_by: Column | str, descending: bool = False
) -> Column:
    """Aggregate a group's values into an array sorted by `order_by`. The array must fit in a single row."""
    value = F.col(value) if isinstance(value, str) else value
    entry = F.struct(F.struct(*order_by).alias("order"), value.alias("value"))
    return F.sort_array(F.collect_list(entry), asc=not descending)["value"]


def nulls_last(value: Column | str) -> Column:
    """Build a nulls-last sort key for use inside structs, where nulls otherwise sort first."""
    return F.struct(F.isnull(value), value)


def sort_structs(structs: Column | str, *fields: str) -> Column:
    """Sort an array of structs by the given fields, each with nulls last."""

    def add_sort_key(item: Column) -> Column:
        return F.struct(
            *(nulls_last(item[field]) for field in fields), item.alias("value")
        )

    return F.sort_array(F.transform(structs, add_sort_key))["value"]


def position_in(choices: Sequence[str], value: Column | str) -> Column:
    """Return the 1-based position of the value in `choices`. Unlisted values and nulls rank last."""
    value = F.col(value) if isinstance(value, str) else value
    return F.coalesce(
        F.nullifzero(F.array_position(F.lit(list(choices)), value)),
        F.lit(len(choices) + 1),
    )
