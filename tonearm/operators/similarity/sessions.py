"""Sessionization and skip detection for listening histories.

A play's idle time runs from the end of the previous play to its own start. A long idle time starts a new session,
and a sufficiently negative one marks the previous play as skipped.

No window covers all of a user's plays. Duplicate plays are first collapsed into one row with a `copies` count,
windows are partitioned by user and day, and day boundaries are handled using a summary with one row per user-day.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tonearm.functions.times import DAY_SECONDS
from tonearm.operators.skew import explode_range

SESSION_GAP = 300
SKIP_SECONDS = 30
DEFAULT_DURATION = 180


def collapse_plays(
    listens: DataFrame, *columns: Column | str, copies: Column | None = None
) -> DataFrame:
    """Group listens by user, epoch `second` and `columns`, computing the `copies` aggregate (a count by default)."""
    second = F.unix_seconds("listened_at").alias("second")
    copies_agg = F.count("*") if copies is None else copies
    return listens.groupBy("user_id", second, *columns).agg(copies_agg.alias("copies"))


def duration(*length_ms_cols: str) -> Column:
    """Return the first non-null length in whole seconds, falling back to `DEFAULT_DURATION`."""
    return F.coalesce(
        F.floor(F.coalesce(*length_ms_cols) / 1000), F.lit(DEFAULT_DURATION)
    )


def _place_plays(plays: DataFrame, tiebreakers: Sequence[str], gap: int) -> DataFrame:
    """Add `day`, the `play_no`, `idle` and `session_no` of each row's first copy, and `next_idle` for its last copy."""
    day_window = Window.partitionBy("user_id", "day").orderBy(
        "second", *map(F.asc_nulls_last, tiebreakers)
    )
    cumulative_window = day_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    # The idle time between duplicates is -duration, so only a corrupt, negative length splits them across sessions.
    breaks_among_copies = f"if(-duration > {gap}, copies - 1, 0)"
    # A non-nullable `day` avoids an inferred null filter on the final join, so both sides reuse one shuffle.
    intraday_plays = (
        plays.withColumn("day", F.zeroifnull(F.floor(F.col("second") / DAY_SECONDS)))
        .withColumns(
            {
                "idle": F.col("second")
                - F.lag("second").over(day_window)
                - F.lag("duration").over(day_window),
                "next_second": F.lead("second").over(day_window),
                "plays": F.sum("copies").over(cumulative_window),
            }
        )
        .withColumn(
            "breaks",
            F.sum(F.expr(f"if(idle > {gap}, 1, 0) + {breaks_among_copies}")).over(
                cumulative_window
            ),
        )
    )

    user_window = Window.partitionBy("user_id").orderBy("day")
    daily_summary = (
        intraday_plays.groupBy("user_id", "day")
        .agg(
            F.expr("min(second) AS opens"),
            F.expr("max_by(second + duration, plays) AS closes"),
            F.expr("max(plays) AS plays"),
            F.expr("max(breaks) AS breaks"),
        )
        .withColumn("overnight", F.col("opens") - F.lag("closes").over(user_window))
        .select(
            "user_id",
            "day",
            "overnight",
            F.lead("opens").over(user_window).alias("next_day_opens"),
            (F.sum("plays").over(user_window) - F.col("plays")).alias("plays_before"),
            (
                F.sum(F.expr(f"breaks + if(overnight > {gap}, 1, 0)")).over(user_window)
                - F.col("breaks")
            ).alias("opened"),
        )
    )
    return intraday_plays.join(daily_summary, ["user_id", "day"]).selectExpr(
        *plays.columns,
        "day",
        "plays_before + plays - copies + 1 AS play_no",
        "coalesce(idle, overnight) AS idle",
        f"opened + breaks - {breaks_among_copies} AS session_no",
        "coalesce(next_second, next_day_opens) - second - duration AS next_idle",
    )


def listen_sessions(
    listens: DataFrame,
    recordings: DataFrame,
    track_texts: DataFrame,
    gap: int = SESSION_GAP,
    skip: int = SKIP_SECONDS,
) -> DataFrame:
    """Return each listen with its per-user sequence number, idle time, session number and skipped flag."""
    plays = (
        collapse_plays(listens, "recording_mbid", "recording_msid")
        .join(
            recordings.select("recording_mbid", "length_ms"), "recording_mbid", "left"
        )
        .join(
            track_texts.select("recording_msid", "duration_ms").dropna(),
            "recording_msid",
            "left",
        )
        .withColumn("duration", duration("length_ms", "duration_ms"))
    )
    sessionized = _place_plays(plays, ["recording_mbid", "recording_msid"], gap)
    return explode_range(sessionized, F.col("copies"), "copy").selectExpr(
        "user_id",
        "play_no + copy AS play_no",
        "timestamp_seconds(second) AS listened_at",
        "recording_msid",
        "recording_mbid",
        "duration",
        "if(copy = 0, idle, -duration) AS idle",
        f"session_no + if(-duration > {gap}, copy, 0) AS session_no",
        f"if(copy = copies - 1, next_idle, -duration) < {-skip} AS skipped",
    )


def completed_plays(
    plays: DataFrame, tiebreakers: Sequence[str], gap: int, skip: int
) -> DataFrame:
    """Return collapsed plays with `day` and `session_no`, counting in `copies` only those known not to be skipped.

    A user's last play is always excluded, as there is no next play to determine whether it was skipped.
    """
    splits_session = f"(-duration > {gap})"
    earlier_copies = f"CASE WHEN -duration < {-skip} THEN 0 WHEN {splits_session} THEN least(copies - 1, 1) ELSE copies - 1 END"
    last_session = f"session_no + if({splits_session}, copies - 1, 0)"
    last_copy = f"if(next_idle >= {-skip}, 1L, 0L)"
    return (
        _place_plays(plays, tiebreakers, gap)
        .selectExpr(
            *plays.drop("copies").columns,
            "day",
            f"stack(2, session_no, {earlier_copies}, {last_session}, {last_copy}) AS (session_no, copies)",
        )
        .filter("copies > 0")
    )
