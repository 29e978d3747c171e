"""Reference implementations of name normalization, truncation and fuzzy matching."""

import re
import unicodedata
from functools import cache

import regex

TITLE_SEPARATORS = [
    "(",
    "[",
    " ft ",
    " ft. ",
    " feat ",
    " feat. ",
    " featuring ",
    " - ",
]
ARTIST_SEPARATORS = [",", *TITLE_SEPARATORS, " with ", " & "]


@cache
def clean(text: str) -> str:
    return " ".join(
        regex.sub(
            r"[^\p{L}\p{N}_ ]", "", unicodedata.normalize("NFKD", text).lower()
        ).split()
    )


def build_lookup_key(*names: str | None) -> str:
    return "".join(clean(name or "") for name in names).replace(" ", "")


def truncate_at_separator(name: str, separators: list[str]) -> str | None:
    return (
        next(
            (
                clean(name[: name.index(separator)])
                for separator in separators
                if separator in name
            ),
            None,
        )
        or None
    )


def attempts(text: dict) -> dict[int, tuple]:
    """Return the (artist, title, release) search terms for each match attempt, keyed by attempt number."""
    title = re.sub(r"(?s)\s+-\s+\d{4}.*master", "", text["track_name"])
    full = (clean(text["artist_name"]), clean(title))
    truncated = (
        truncate_at_separator(text["artist_name"], ARTIST_SEPARATORS),
        truncate_at_separator(title, TITLE_SEPARATORS),
    )
    release = clean(text["release_name"] or "") or None
    attempts = {
        1: (*full, release),
        2: full,
        3: (truncated[0], full[1]),
        4: truncated,
        5: (full[0], truncated[1]),
    }
    return {
        attempt_no: (*names, None)[:3]
        for attempt_no, names in attempts.items()
        if None not in names
    }


@cache
def edits(left: str, right: str) -> int:
    """Return the Levenshtein distance, capped at 6."""
    if abs(len(left) - len(right)) > 5:
        return 6
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        previous_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    previous_row[j] + (left_char != right_char),
                    previous_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row[-1], 6)


def distance(attempt: tuple, candidate: dict) -> tuple[int, bool]:
    """Return the maximum per-field edit distance to a catalog candidate, and whether it had to be truncated."""
    artist, title, release = attempt
    max_distance, was_truncated = 0, False
    for query, column, separators in (
        (artist, "artist_credit_name", ARTIST_SEPARATORS),
        (title, "recording_name", TITLE_SEPARATORS),
    ):
        edit_distance = edits(query, clean(candidate[column]))
        if edit_distance > 5 and (
            truncated := truncate_at_separator(candidate[column], separators)
        ):
            edit_distance = edits(query, truncated)
            was_truncated = True
        max_distance = max(max_distance, edit_distance)
        if max_distance > 5:
            return max_distance, was_truncated
    return (
        max(
            max_distance,
            edits(release, clean(candidate["release_name"])) if release else 0,
        ),
        was_truncated,
    )


@cache
def trigrams(text: str) -> frozenset[str]:
    words = regex.findall(r"[\p{L}\p{N}]+", text.lower())
    return frozenset(
        f"  {word} "[start : start + 3]
        for word in words
        for start in range(len(word) + 1)
    )


def similarity(left: str, right: str) -> float:
    return len(trigrams(left) & trigrams(right)) / max(
        len(trigrams(left) | trigrams(right)), 1
    )
