"""Helpers for reading, identifying, sampling, filtering and editing documents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tonearm.operators.skew import lookup
from tonearm.session import configure
from tonearm.sources.scratch import materialize

IDENTITY_TYPE = "struct<doc_id: bigint, content: bigint>"


class Corpus:
    """A folder of Parquet tables. Creating an instance configures the Spark session."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = configure(spark)
        self.folder = str(folder).rstrip("/")

    def read(self, name: str) -> DataFrame:
        """Read all columns of the Parquet file or folder `<folder>/<name>.parquet`."""
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")


def text_or_empty() -> Column:
    """Return `text` as valid UTF-8, replacing null with an empty string."""
    return F.coalesce(F.make_valid_utf8("text"), F.lit(""))


def identity(*extra_cols: str) -> Column:
    """Build the null-safe join key `document` from `doc_id` and a hash of `text` and `extra_cols`.

    Joining on it preserves rows with a null ID and distinguishes different texts that share an ID.
    """
    doc_id = F.col("doc_id").cast("long")
    content_hash = F.xxhash64("text", *extra_cols)
    return F.struct(doc_id.alias("doc_id"), content_hash.alias("content")).alias(
        "document"
    )


def join_texts(
    texts: DataFrame, annotations: DataFrame, join_key: str, how: str
) -> DataFrame:
    """Join full texts to a narrow table of annotations with about one row per key.

    Annotations grow with the corpus, so they are never broadcast. A shuffle hash join avoids sorting the texts.
    """
    return texts.join(materialize(annotations).hint("shuffle_hash"), join_key, how)


def without_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Drop documents whose identity key appears in the `document` column of `excluded_docs`."""
    keyed_docs = docs.select(F.struct("*").alias("row"), identity())
    return join_texts(
        keyed_docs, excluded_docs.select("document").distinct(), "document", "left_anti"
    ).select("row.*")


def without_lines(
    docs: DataFrame, edits: DataFrame, join_key: Column, how: str = "left"
) -> DataFrame:
    """Remove the 0-based lines in `edits.removed_lines` from documents whose `join_key` matches `edits.document`.

    `edits` must have at most one row per document; an inner join drops documents that have none. The `n_chars`
    column is updated if present.
    """
    joined = join_texts(
        docs.select(F.struct("*").alias("row"), join_key), edits, "document", how
    )
    with_lines = joined.withColumn(
        "lines", F.when(F.size("removed_lines") > 0, F.split("row.text", "\n"))
    )
    remaining_indices = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "removed_lines"
    )
    remaining_text = F.array_join(
        F.transform(remaining_indices, lambda i: F.get("lines", i)), "\n"
    )
    edited = with_lines.select(
        "row", F.when(F.col("lines").isNotNull(), remaining_text).alias("rest")
    )
    row = F.col("row").withField("text", F.coalesce("rest", "row.text"))
    if "n_chars" in docs.columns:
        length = F.length("rest").cast(docs.schema["n_chars"].dataType)
        row = row.withField("n_chars", F.coalesce(length, "row.n_chars"))
    return edited.select(row.alias("row")).select("row.*")


def sample_documents(docs: DataFrame, size: int, *strata: str) -> DataFrame:
    """Sample up to `size` documents by ID hash, roughly balanced across strata. Rows with null keys are excluded.

    Returns `doc_id`, the strata columns, `text` and `rank`, the expected rank of the document's hash within its
    stratum. This avoids sorting each stratum, and only IDs are shuffled to select the sample.
    """
    keys = ["doc_id", *strata]
    ids = docs.select(*keys).dropna().distinct()
    stratum_counts = ids.groupBy(*strata).count()
    ids_with_counts = (
        lookup(ids, stratum_counts, list(strata), "inner")
        if strata
        else ids.withColumn("count", stratum_counts.scalar())
    )
    hash_fraction = F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / 2**53
    ranked_ids = ids_with_counts.select(
        *keys, (hash_fraction * F.col("count")).alias("rank")
    )
    sampled_ids = (
        ranked_ids.filter(F.col("rank") < 2 * size).orderBy("rank", *keys).limit(size)
    )
    texts = docs.select(*keys, "text").join(F.broadcast(sampled_ids), keys)
    return materialize(texts.groupBy(*keys, "rank").agg(F.min("text").alias("text")))
