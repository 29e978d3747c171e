"""Look up entities by ID, following redirects for merged IDs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonearm.functions.lists import elements
from tonearm.operators.rows import first_by, union_with_label
from tonearm.operators.skew import lookup, skew_safe_semi_join


def _known_ids(df: DataFrame, id_column: str, *columns: str) -> DataFrame:
    """Explode each row into one row per ID: its current ID first, then the IDs merged into it."""
    ids = F.posexplode(F.concat(F.array(id_column), elements("old_mbids"))).alias(
        "place", "original_mbid"
    )
    return df.select(F.col(id_column).alias("mbid"), *columns, ids)


def _deduplicate_id_targets(known_ids: DataFrame, key: list[str]) -> DataFrame:
    """Keep one target per ID: the merge target with the smallest `mbid`, or the ID's own row if there is none."""
    return first_by(known_ids, key, [F.col("place") == 0, "mbid"])


def current_rows(df: DataFrame, id_column: str, *columns: str) -> DataFrame:
    """Map each current or merged `original_mbid` to the `mbid` and given `columns` of its target row."""
    return _deduplicate_id_targets(
        _known_ids(df, id_column, *columns), ["original_mbid"]
    ).select("original_mbid", "mbid", *columns)


def resolve_entities(
    requests: DataFrame,
    artists: DataFrame,
    releases: DataFrame,
    recordings: DataFrame,
    canonical_releases: DataFrame,
    recording_redirects: DataFrame,
) -> DataFrame:
    """Resolve each requested ID to its current ID, name and canonical ID, following merges.

    Unknown IDs are returned with nulls. Artists have no canonical ID.
    """
    requested_ids = requests.withColumnRenamed("mbid", "original_mbid")
    key = ["entity", "original_mbid"]
    tables = {"artist": artists, "release": releases, "recording": recordings}
    known_ids = union_with_label(
        "entity",
        {
            entity: _known_ids(df, f"{entity}_mbid", "name")
            for entity, df in tables.items()
        },
    )
    matched = _deduplicate_id_targets(
        skew_safe_semi_join(known_ids, requested_ids, *key), key
    )
    canonical = {
        "release": canonical_releases.selectExpr(
            "release_mbid AS mbid", "canonical_release_mbid AS best"
        ),
        "recording": recording_redirects.selectExpr(
            "recording_mbid AS mbid", "canonical_recording_mbid AS best"
        ),
    }
    resolved = matched.join(
        union_with_label("entity", canonical), ["entity", "mbid"], "left"
    )
    return lookup(requested_ids, resolved, key).selectExpr(
        "action_id",
        "position",
        *key,
        "mbid",
        "name",
        "if(entity = 'artist', NULL, coalesce(best, mbid)) AS canonical_mbid",
    )
