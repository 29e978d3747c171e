"""Jobs that run with production settings on a folder containing the `documents`, `pages` and `benchmark` tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tonearm.llm.decontamination import find_leaks, find_short_items
from tonearm.llm.documents import Corpus
from tonearm.llm.language_id import fit_language_model, identify_languages
from tonearm.llm.line_dedup import dedup_lines
from tonearm.llm.near_duplicates import near_duplicate_groups
from tonearm.llm.packing import pack_documents
from tonearm.llm.quality import evaluate_quality
from tonearm.llm.secret_scan import (
    PATTERNS,
    RANDOM,
    find_secrets,
    fit_randomness_model,
    labelled_samples,
)
from tonearm.llm.token_counts import count_tokens
from tonearm.llm.token_files import TokenFiles
from tonearm.llm.tokenizer import ids_crc32
from tonearm.llm.url_filter import ALLOW, BLOCK, UrlRule, judge_urls
from tonearm.operators.skew import lookup, repartition_small_input
from tonearm.sources.scratch import new_scratch_path

WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.json"
END_ID = 2

URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)

# DuckDB SQL equivalent of `url_verdicts`.
URL_VERDICTS_SQL = """
WITH rules(verdict, host, path) AS (
    VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'), ('block', 'example.com', '/de/'),
        ('allow', 'org', '/fr/')
), urls AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT u.page_id, u.host, u.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
FROM urls u LEFT JOIN rules r ON ends_with('.' || u.host, '.' || r.host) AND starts_with(u.path, r.path)
QUALIFY row_number() OVER (PARTITION BY u.page_id ORDER BY length(r.host || r.path) DESC) = 1
"""


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return repartition_small_input(Corpus(spark, folder).read("documents"), "doc_id")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding a quarter of the documents out of training for evaluation."""
    docs = _documents(spark, folder)
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions = identify_languages(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(_documents(spark, folder))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics, its boilerplate lines and whether it passes the quality filter."""
    return evaluate_quality(_documents(spark, folder))


def packed_sequences(
    spark: SparkSession, folder: str, vocabulary: str = WORD_VOCABULARY
) -> DataFrame:
    """Return the source document span of each training sequence, with a checksum of its token ids."""
    return training_sequences(_documents(spark, folder), vocabulary).drop("ids")


def training_sequences(docs: DataFrame, vocabulary: str = WORD_VOCABULARY) -> DataFrame:
    """Pack documents into training sequences with their token `ids` and an `ids_crc32` checksum."""
    return pack_documents(docs, vocabulary, END_ID).withColumn(
        "ids_crc32", F.arrow_udf(ids_crc32, "long")("ids")
    )


def token_counts(
    spark: SparkSession,
    folder: str,
    vocabulary: str = WORD_VOCABULARY,
    limit: int = 2048,
) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed a context length of `limit` tokens."""
    return count_tokens(_documents(spark, folder), vocabulary).withColumn(
        "over_limit", F.col("n_tokens") > limit
    )


def url_verdicts(
    spark: SparkSession, folder: str, rules: tuple[UrlRule, ...] = URL_RULES
) -> DataFrame:
    """Return whether each page's URL is allowed or blocked, along with the matching rule."""
    return judge_urls(Corpus(spark, folder).read("pages"), rules)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Report benchmark contamination per document, with the matched items and the minimum edit distance.

    Items short enough to match by chance are listed separately in `short_item_ids` and do not set `contaminated`.
    """
    docs = _documents(spark, folder)
    benchmark = Corpus(spark, folder).read("benchmark")
    leaks = find_leaks(docs, benchmark)
    leaks_by_doc = leaks.groupBy(F.col("doc_id").alias("leaking_id")).agg(
        F.sort_array(F.collect_list("item_id")).alias("items"),
        F.min("edit_distance").alias("edit_distance"),
    )
    short_matches = find_short_items(docs, benchmark).groupBy(
        F.col("doc_id").alias("holding_id")
    )
    short_items_by_doc = short_matches.agg(
        F.sort_array(F.collect_list("item_id")).alias("short_items")
    )
    with_leaks = lookup(
        docs.select("doc_id"),
        leaks_by_doc,
        F.col("doc_id").eqNullSafe(F.col("leaking_id")),
    )
    return lookup(
        with_leaks, short_items_by_doc, F.col("doc_id").eqNullSafe(F.col("holding_id"))
    ).select(
        "doc_id",
        F.col("items").isNotNull().alias("contaminated"),
        F.coalesce(F.array_size("items"), F.lit(0)).cast("long").alias("n_items"),
        F.coalesce("items", F.array()).alias("item_ids"),
        "edit_distance",
        F.coalesce("short_items", F.array()).alias("short_item_ids"),
    )


def export_token_ids(
    spark: SparkSession,
    folder: str,
    out: str | None = None,
    vocabulary: str = BYTE_VOCABULARY,
) -> DataFrame:
    """Write all documents' token ids to Parquet, then read back each document's location and checksum."""
    files = TokenFiles(spark, out or new_scratch_path(spark, "tokens"))
    files.write(_documents(spark, folder), vocabulary, END_ID)
    return (
        files.read()
        .withColumn("ids_crc32", F.arrow_udf(ids_crc32, "long")("ids"))
        .drop("ids")
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return the spans of secrets in each document, with counts by kind and a digest of the pattern-matched spans."""
    docs = _documents(spark, folder)
    scanned = find_secrets(docs, fit_randomness_model(labelled_samples(docs)))

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        return F.array_join(
            F.transform(secrets, lambda s: F.concat_ws(":", s.kind, s.start, s.end)),
            ",",
        )

    return scanned.select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERNS
        ),
        F.sha2(format_spans(filter_by_kind(*PATTERNS)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
        F.size(filter_by_kind(RANDOM)).cast("long").alias(f"n_{RANDOM}"),
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text without exact or near duplicates of earlier lines in the corpus."""
    non_empty_count = F.coalesce(
        F.array_size(F.array_remove(F.split("text", "\n"), "")), F.lit(0)
    ).cast("long")
    docs = _documents(spark, folder).select(
        "doc_id", "text", non_empty_count.alias("n_lines")
    )
    return dedup_lines(docs).withColumn("n_removed", F.col("n_lines") - non_empty_count)
