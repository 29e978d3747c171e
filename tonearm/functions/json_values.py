"""Strictly typed accessors for untrusted JSON.

Values are Spark variants. A missing key is SQL null, whereas a JSON null is a variant value. Accessors do not coerce
between types: a type mismatch returns null.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

JSON_OBJECT_TYPE = "map<string,variant>"


def parse_object(text: Column | str) -> Column:
    """Parse the text into a map of fields, or return null unless it is exactly one JSON object."""
    # Spark ignores anything after the first JSON value. To reject trailing content, parse `[text, checksum]` and
    # verify that the checksum is the second element.
    checksum = F.xxhash64(text)
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(","), checksum.cast("string"), F.lit("]"))
    )

    def unwrap(pair: Column) -> Column:
        return F.when(
            F.try_variant_get(pair, "$[1]", "bigint") == checksum,
            F.try_variant_get(pair, "$[0]", JSON_OBJECT_TYPE),
        )

    return F.transform(F.array(wrapped), unwrap)[0]


def as_object(value: Column) -> Column:
    """Return a JSON object as a map of variants."""
    return value.try_cast(JSON_OBJECT_TYPE)


def as_list(value: Column) -> Column:
    """Return a JSON array as an array of variants."""
    return value.try_cast("array<variant>")


def as_string(value: Column) -> Column:
    """Return the value of a JSON string. Casting through binary rejects all other JSON types."""
    return value.try_cast("binary").cast("string")


def as_integer(value: Column) -> Column:
    """Return a JSON integer as a bigint if it fits in 64 bits."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def as_integer_or_digits(value: Column) -> Column:
    """Return a JSON integer or a string of digits as a bigint."""
    return F.coalesce(as_integer(value), parse_digits(as_string(value)))


def parse_digits(text: Column | str) -> Column:
    """Parse a string containing only ASCII digits as a bigint."""
    return F.regexp_substr(text, F.lit(r"\A[0-9]+\z")).try_cast("bigint")


def is_blank(value: Column) -> Column:
    """Check whether the value is missing, JSON null or an empty string."""
    return F.coalesce(value.try_cast("string"), F.lit("")) == ""
