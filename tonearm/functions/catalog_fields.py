"""Column expressions that extract nested fields shared by the catalog tables."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tonearm.functions.lists import elements, filter_non_null_field, or_empty
from tonearm.functions.times import valid_date

VARIOUS_ARTISTS = "Various Artists"


def credits() -> Column:
    """Return the credit entries with a non-null `artist_mbid`, in credit order."""
    return filter_non_null_field("credits", "artist_mbid")


def credited_ids() -> Column:
    """Return the credited artists' MBIDs, in credit order."""
    return elements("credits.artist_mbid")


def voted_tags() -> Column:
    """Return the tag entries with a non-null tag and a positive vote count."""
    return or_empty(
        F.expr("filter(tags, entry -> entry.tag IS NOT NULL AND entry.votes > 0)")
    )


def release_tracks() -> Column:
    """Return a release's tracks as a flat array, ordered by medium and then position."""
    return F.flatten(elements("media.tracks"))


def track_recordings() -> Column:
    """Return a release's recording MBIDs in track order, including duplicates."""
    return elements(release_tracks()["recording_mbid"])


def first_release_date() -> Column:
    """Return a release group's first release date, or null if it is incomplete or invalid."""
    return valid_date("first_year", "first_month", "first_day")
