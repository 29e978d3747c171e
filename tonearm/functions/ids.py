"""UUID validation and generation, and deterministic random sampling."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_uuid(text: Column | str) -> Column:
    """Check for 32 hex digits, ignoring hyphens, outer braces and a `urn:uuid:` prefix. Null input returns null."""
    return F.replace(text, F.lit("-")).rlike(r"\A(urn:uuid:)?\{*[0-9a-fA-F]{32}\}*\z")


def uuid_from_digest(digest: Column | str) -> Column:
    """Derive a version 8 UUID from a binary digest, so identical content always gets the same ID."""
    return F.regexp_replace(
        F.lower(F.hex(digest)), r"(.{8})(.{4})(.{3})(.{3})(.{12}).*", "$1-$2-8$3-a$4-$5"
    )


def seeded_hash(seed: int, *keys: Column | str) -> Column:
    """Hash the seed and keys to a pseudorandom long that is stable across runs, partitionings and task retries."""
    return F.xxhash64(F.lit(seed), *keys)


def sample_from_stratum(
    seed: int,
    keys: Sequence[str],
    stratum: Column,
    num_strata: Column,
    population_size: Column,
) -> Column:
    """Sample one of `num_strata` distinct indices in [0, `population_size`) without enumerating the population.

    The index range is rotated by a random offset so that every index is equally likely, then split into strata
    that each yield one sample.
    """
    low = F.floor(stratum * population_size / num_strata)
    high = F.floor((stratum + 1) * population_size / num_strata)
    rotation = F.pmod(seeded_hash(seed, *keys, F.lit("rotation")), population_size)
    return (
        low + F.pmod(seeded_hash(seed, *keys, stratum), high - low) + rotation
    ) % population_size
