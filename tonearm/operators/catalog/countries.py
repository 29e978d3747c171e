"""Resolve areas to countries by traversing the area hierarchy."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonearm.sources.scratch import materialize


def area_countries(areas: DataFrame) -> DataFrame:
    """Return the nearest country codes, and the number of hops to them, for each area within a country.

    Uses pointer jumping: each area points to its highest ancestor so far, and areas with a country code point to
    themselves. Each jump doubles the distance covered, so the iteration count is logarithmic in the hierarchy depth.
    Iteration stops when no resolved path reaches the current depth limit, so it also terminates on cycles and paths
    with no country, which are excluded from the result.
    """
    pointers = areas.selectExpr(
        "area_id",
        "if(alpha2 IS NULL, parent_id, area_id) AS top_id",
        "int(alpha2 IS NULL) AS depth",
        "alpha2",
        "alpha3",
    )
    depth_limit = max_depth = 0
    while max_depth == depth_limit:
        depth_limit = 4 * depth_limit + 3
        pointers = materialize(_jump_pointers(_jump_pointers(pointers)))
        max_depth = pointers.filter("alpha2 IS NOT NULL").agg(F.max("depth")).first()[0]
    return pointers.filter("alpha2 IS NOT NULL").drop("top_id")


def _jump_pointers(pointers: DataFrame) -> DataFrame:
    joined = pointers.alias("own").join(
        pointers.alias("top"), F.expr("own.top_id = top.area_id")
    )
    return joined.selectExpr(
        "own.area_id",
        "top.top_id",
        "own.depth + top.depth AS depth",
        "top.alpha2",
        "top.alpha3",
    )


def artist_countries(artists: DataFrame, areas: DataFrame) -> DataFrame:
    """Return one row per artist with its country codes, or nulls if the country cannot be resolved."""
    joined = artists.join(area_countries(areas), "area_id", "left")
    return joined.select("artist_mbid", "name", "alpha2", "alpha3", "depth")
