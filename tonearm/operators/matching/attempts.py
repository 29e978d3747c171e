"""Generate the name variants that the matcher tries for a submitted text."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonearm.functions.text import cleaned, null_if_empty

# Separators that introduce a title suffix or additional credited artists, in priority order.
TITLE_SEPARATORS = (
    "(",
    "[",
    " ft ",
    " ft. ",
    " feat ",
    " feat. ",
    " featuring ",
    " - ",
)
ARTIST_SEPARATORS = (",", *TITLE_SEPARATORS, " with ", " & ")

# A suffix such as " - 2011 Remaster".
REMASTER_SUFFIX_PATTERN = r"(?Us)(?<!\s)\s+-\s+\d{4}.*master"


def truncate_at_separator(column: str, separators: Sequence[str]) -> Column:
    """Truncate a name at its highest-priority separator and clean it. Return null if it has none or ends up empty."""
    cases = " ".join(
        f"WHEN contains({column}, '{sep}') THEN substring_index({column}, '{sep}', 1)"
        for sep in separators
    )
    return null_if_empty(cleaned(F.expr(f"CASE {cases} END")))


def name_forms(
    artist: str, title: str, release: str, conservative: bool = False
) -> dict[str, Column]:
    """Build expressions for the cleaned name columns and the truncated artist and title variants."""
    artist_separators = [
        sep for sep in ARTIST_SEPARATORS if not (conservative and sep == " & ")
    ]
    return {
        "full_artist": cleaned(artist),
        "full_title": cleaned(title),
        "full_release": cleaned(release),
        "short_artist": truncate_at_separator(artist, artist_separators),
        "short_title": truncate_at_separator(title, TITLE_SEPARATORS),
    }


def match_attempts(texts: DataFrame, conservative: bool = False) -> DataFrame:
    """Generate up to five match attempts per text.

    The order is: 1 with the release, 2 without it, 3 artist truncated, 4 both truncated, 5 title truncated.
    `conservative` mode is for manually entered names: it ignores the release, skips remaster suffix removal and
    never splits artists on " & ".
    """
    if conservative:
        texts = texts.withColumn("release_name", F.lit(""))
    else:
        texts = texts.withColumn(
            "track_name", F.regexp_replace("track_name", REMASTER_SUFFIX_PATTERN, "")
        )
    variants = texts.withColumns(
        name_forms("artist_name", "track_name", "release_name", conservative)
    )
    return variants.selectExpr(
        "recording_msid",
        """stack(5,
            1, full_artist, full_title, full_release,
            2, full_artist, full_title, NULL,
            3, short_artist, full_title, NULL,
            4, short_artist, short_title, NULL,
            5, full_artist, short_title, NULL
        ) AS (attempt, artist_name, track_name, release_name)""",
    ).filter(
        "artist_name IS NOT NULL AND track_name IS NOT NULL AND (attempt > 1 OR release_name <> '')"
    )
