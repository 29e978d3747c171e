"""Entity definitions for attributing listens to artists, recordings, releases and release groups."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonearm.functions.ids import is_uuid
from tonearm.functions.lists import elements
from tonearm.functions.text import null_if_empty
from tonearm.operators.skew import lookup, salted_left_join


class Dimensions(Protocol):
    """Catalog dimension tables that provide names and artwork for statistics."""

    artists: DataFrame
    recordings: DataFrame
    release_dimension: DataFrame
    release_group_dimension: DataFrame


@dataclass(frozen=True)
class Entity:
    """An entity type that can be ranked in a chart.

    `submitted` lists the listen columns used for attribution, and `resolve` maps them to the `identity` columns,
    which are listed in tie-break order. Those ending in `_name` are compared case-insensitively. `carried` columns
    are functionally dependent on the identity. Rows with an empty `required_name` column are not shown.
    """

    name: str
    submitted: Sequence[str]
    resolve: Callable[[DataFrame, Dimensions], DataFrame]
    identity: Sequence[str]
    required_name: str
    carried: Sequence[str] = ()

    @property
    def names(self) -> list[str]:
        """The identity columns that hold names."""
        return [column for column in self.identity if column.endswith("_name")]

    @property
    def ids(self) -> list[str]:
        """The identity columns that hold an id or an array of ids."""
        return [column for column in self.identity if not column.endswith("_name")]

    def is_presentable(self) -> Column:
        """Return a predicate that checks that the required name is non-empty and any ids are valid UUIDs."""
        id_checks = (
            (
                F.forall(column, is_uuid)
                if column.endswith("_mbids")
                else F.isnull(column) | is_uuid(column)
            )
            for column in self.ids
        )
        return reduce(and_, id_checks, F.col(self.required_name) != "")


def _resolve_artists(listens: DataFrame, dimensions: Dimensions) -> DataFrame:
    exploded = listens.withColumn(
        "artist_mbid", F.explode_outer(F.array_compact("artist_credit_mbids"))
    )
    with_names = salted_left_join(
        exploded,
        dimensions.artists.select("artist_mbid", "name"),
        "artist_mbid",
        "user_id",
    )
    return with_names.withColumn("artist_name", F.coalesce("name", "artist_name"))


def _resolve_recordings(listens: DataFrame, _: Dimensions) -> DataFrame:
    optional_columns = {
        column: null_if_empty(column)
        for column in ("recording_mbid", "release_mbid", "release_name")
    }
    return listens.withColumns(
        {**optional_columns, "artist_mbids": elements("artist_credit_mbids")}
    )


def _coalesce_catalog_metadata(
    listens: DataFrame, release_metadata: DataFrame, title_column: str
) -> DataFrame:
    """Use the release's catalog title and artists where available, falling back to the submitted values."""
    submitted = listens.withColumnsRenamed(
        {"release_name": "submitted_title", "artist_name": "submitted_artist"}
    )
    return salted_left_join(
        submitted, release_metadata, "release_mbid", "user_id"
    ).withColumns(
        {
            title_column: F.coalesce(title_column, "submitted_title"),
            "artist_name": F.coalesce("artist_name", "submitted_artist"),
            "artist_mbids": F.coalesce("artist_mbids", elements("artist_credit_mbids")),
            "release_mbid": null_if_empty("release_mbid"),
        }
    )


def _resolve_releases(listens: DataFrame, dimensions: Dimensions) -> DataFrame:
    return _coalesce_catalog_metadata(
        listens, dimensions.release_dimension, "release_name"
    ).filter("release_name <> ''")


def _resolve_release_groups(listens: DataFrame, dimensions: Dimensions) -> DataFrame:
    releases = dimensions.release_dimension.select("release_mbid", "release_group_mbid")
    release_groups = lookup(
        releases, dimensions.release_group_dimension, "release_group_mbid", "inner"
    )
    return _coalesce_catalog_metadata(
        listens, release_groups, "release_group_name"
    ).filter("release_group_name <> ''")


_ARTIST_COLUMNS = ("artist_name", "artist_credit_mbids")
_RELEASE_COLUMNS = (*_ARTIST_COLUMNS, "release_name", "release_mbid")

ARTISTS = Entity(
    name="artists",
    submitted=_ARTIST_COLUMNS,
    resolve=_resolve_artists,
    identity=("artist_name", "artist_mbid"),
    required_name="artist_name",
)
RECORDINGS = Entity(
    name="recordings",
    submitted=(*_RELEASE_COLUMNS, "recording_name", "recording_mbid"),
    resolve=_resolve_recordings,
    identity=(
        "recording_name",
        "recording_mbid",
        "artist_name",
        "artist_mbids",
        "release_name",
        "release_mbid",
    ),
    required_name="artist_name",
)
RELEASES = Entity(
    name="releases",
    submitted=_RELEASE_COLUMNS,
    resolve=_resolve_releases,
    identity=("release_name", "release_mbid", "artist_name", "artist_mbids"),
    required_name="release_name",
    carried=("caa_id",),
)
RELEASE_GROUPS = Entity(
    name="release_groups",
    submitted=_RELEASE_COLUMNS,
    resolve=_resolve_release_groups,
    identity=(
        "release_group_name",
        "release_group_mbid",
        "artist_name",
        "artist_mbids",
    ),
    required_name="release_group_name",
    carried=("caa_id",),
)
ENTITIES = (ARTISTS, RECORDINGS, RELEASES, RELEASE_GROUPS)
