"""Incremental popularity updates from newly ingested listens."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonearm.functions.times import in_time_range, from_micros
from tonearm.operators import popularity
from tonearm.plans.datasets import PREVIOUS_RUN, Datasets
from tonearm.sources.store import Store

SKETCHES = "popularity_sketches"


def fold_in_arrivals(
    store: Store, listens: DataFrame, until: datetime | None = None
) -> None:
    """Merge listens ingested between the stored watermark and `until` into the stored sketches.

    The watermark is committed together with the sketches, so no row is counted twice.
    """
    watermark = store.properties.get(SKETCHES, {}).get("covered_until")
    watermark = watermark and datetime.fromisoformat(watermark)
    if until is None:
        until = from_micros(
            listens.agg(F.unix_micros(F.max("created"))).first()[0] or 0
        )
    if watermark and until <= watermark:
        return
    sketches = popularity.build_popularity_sketches(
        listens.filter(in_time_range("created", watermark, until))
    )
    if watermark:
        sketches = popularity.merge_sketches(store.read(SKETCHES), sketches)
    store.publish(SKETCHES, sketches, covered_until=until)


def popularity_incremental_approx(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    first_until: datetime = PREVIOUS_RUN,
) -> DataFrame:
    """Return exact listen counts and approximate distinct listener counts for recordings and artists.

    Listens are merged in two batches: those ingested up to `first_until`, then all later ones.
    """
    listens = Datasets(spark, data_dir, out).listens
    store = Store(spark, out)
    fold_in_arrivals(store, listens, first_until)
    fold_in_arrivals(store, listens)
    return popularity.estimate_popularity(store.read(SKETCHES))
