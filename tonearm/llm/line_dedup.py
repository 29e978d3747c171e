"""Corpus-wide removal of exact and near-duplicate lines, implemented entirely with DataFrame functions.

Each line is normalized by lowercasing it and joining its runs of letters, marks and digits with spaces (the `wording`
column). Two normalized lines are connected by an edge if their edit similarity is high. They are a candidate pair if
their word SimHashes are close, or if they share enough *anchors*: the character n-grams with the smallest hashes (a
bottom-k MinHash sketch). Changing one word can flip many SimHash bits but preserves most anchors. The `place` column
locates a line by document and line number, and `node` numbers the normalized lines in order of first occurrence.
"""

import math
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonearm.llm.components import connected_components
from tonearm.llm.documents import identity, join_texts, without_lines
from tonearm.llm.hamming import FINGERPRINT_BITS, hamming_distance, pigeonhole_cells
from tonearm.operators.rows import with_columns_evaluated_once, union_all
from tonearm.operators.skew import lookup, repartition_for_compute, skew_safe_semi_join
from tonearm.sources.scratch import materialize, materialize_results

WORD = r"[\p{L}\p{M}\p{N}]+"
WIDE_CHAR = r"[\x{10000}-\x{10FFFF}]"
SIGN_BIT = -(1 << 63)
CHUNK_CHARS = (24, 96, 384, 3072)
PIECE_CHARS = 4
STRETCH_CHARS = 32
# Prefix lengths per allowed edit. These suffice to reject unrelated texts, which need 2+ edits per 3 characters.
HEAD_CHARS_PER_EDIT = (1.5, 2.25)
# A group with more distinct lines than this under one fingerprint is searched as a cluster, not line by line in tiles.
MAX_TILED_GROUP = 16
# Cap on the edit distance computed to such a group's first line. Above it, the length is used as an upper bound.
MAX_COUNTED_EDITS = 384
# Shuffle size per fingerprint, shuffle size per pair and minimum batch size, all in characters of text.
PRINT_CHARS = 16
PAIR_CHARS = 150
MIN_WAVE_CHARS = 64 << 20


class Anchors(NamedTuple):
    """Two lines are candidates if the longer has at least `min_chars` and `shared` of their `count` anchors match."""

    min_chars: int
    gram_chars: int
    count: int
    shared: int


# Ordered by increasing length. Longer lines need longer n-grams to avoid false-positive candidates.
ANCHORS = (
    Anchors(0, 2, 8, 3),
    Anchors(16, 4, 10, 3),
    Anchors(40, 8, 12, 2),
    Anchors(80, 12, 12, 2),
)


@dataclass(frozen=True)
class FuzzyLines:
    """Deduplication settings. Normalized lines match if 1 - edit distance / longer length >= `min_similarity`.

    Candidates are all pairs within Hamming distance `max_distance`, plus those matched by the `anchors` for their
    length. A pair can be missed if dense edits leave few n-grams intact; more or shorter anchors improve recall.
    `cell_size` affects performance only.
    """

    max_distance: int = 3
    min_similarity: float = 0.8
    cell_size: int = 512
    anchors: tuple[Anchors, ...] = ANCHORS


def dedup_lines(docs: DataFrame, settings: FuzzyLines = FuzzyLines()) -> DataFrame:
    """Remove the lines found by `surplus_lines`. A document that loses every line is kept with empty text.

    Null texts, empty texts and lines without a letter or digit are unchanged. Long lines are compared in full.
    Rows with the same id and text are treated as one document and get the same result. Null ids sort first.
    The first occurrence of a duplicate line is kept. Empty input yields no rows, and other columns pass through.
    """
    locations = surplus_lines(docs, settings).select("place.*")
    removals = locations.groupBy("document").agg(
        F.collect_set("line_no").alias("removed_lines")
    )
    return without_lines(docs, removals, identity())


def surplus_lines(docs: DataFrame, settings: FuzzyLines = FuzzyLines()) -> DataFrame:
    """Return the `place` of every line except the first (by `doc_id` and line number) in each connected component."""

    def build_index() -> list[DataFrame]:
        lines = materialize(_hashed_lines(docs, settings))
        keys = ["fingerprint", "wording_hash"]
        line_counts = lines.groupBy(*keys).agg(
            F.min("place").alias("first_place"), F.count("*").alias("copies")
        )
        nodes = materialize(
            line_counts.orderBy("first_place").withColumn(
                "node", F.monotonically_increasing_id()
            )
        )
        exact_duplicates = lines.join(nodes.filter("copies > 1"), keys).filter(
            "place != first_place"
        )
        return [
            _anchor_prints(lines, settings, _wave_chars(nodes)),
            nodes,
            exact_duplicates.select("place"),
        ]

    def find_duplicates() -> list[DataFrame]:
        anchor_fingerprints, nodes, exact_duplicates = materialize_results(
            docs.sparkSession, build_index
        )
        return [
            exact_duplicates.union(
                _variants(docs, nodes, anchor_fingerprints, settings)
            )
        ]

    return materialize_results(docs.sparkSession, find_duplicates)[0]


def simhash(hashes: Column) -> Column:
    """Compute the SimHash of an array of longs, setting each bit that is set in more than half of them.

    Several counters, each just wide enough for the array size, are packed into one long so that a single pass counts
    several bit positions. Each counter is initialized so that a majority carries into its top bit.
    """

    def compute_with_width(width: int) -> Column:
        low_bits = sum(1 << offset for offset in range(0, FINGERPRINT_BITS, width))
        # Keep the sign bit flipped so that the highest counter cannot overflow the long.
        initial = ((1 << width - 1) - 1 - F.shiftright(F.size(hashes), 1)).cast(
            "long"
        ) * low_bits + SIGN_BIT

        def set_majority_bits(bits: Column, shift: Column) -> Column:
            counters = F.aggregate(
                hashes,
                initial,
                lambda acc, x: acc
                + F.call_function("shiftright", x, shift).bitwiseAND(low_bits),
            )
            majority_bits = F.shiftright(
                counters.bitwiseXOR(SIGN_BIT), width - 1
            ).bitwiseAND(low_bits)
            return bits.bitwiseOR(F.call_function("shiftleft", majority_bits, shift))

        return F.aggregate(
            F.lit(list(range(width))), F.lit(0).cast("long"), set_majority_bits
        )

    size = F.size(hashes)
    return (
        F.when(size < 1 << 8, compute_with_width(8))
        .when(size < 1 << 16, compute_with_width(16))
        .otherwise(compute_with_width(32))
    )


def are_similar(left: Column, right: Column, min_similarity: float) -> Column:
    """Return whether 1 - edit distance / longer length is at least `min_similarity`.

    Edit distance takes quadratic time, so cheaper bounds are tried first. The sum of per-chunk distances is an upper
    bound that accepts most similar pairs. Most others are rejected by a lower bound: one text is split into short
    segments, and each segment missing from the other text near the same position requires a separate edit.
    """

    def check_similarity(lengths: Column) -> Column:
        max_length = F.array_max(lengths)
        max_edits = _allowed_edits(max_length, min_similarity)

        def is_similar_by_chunks(chunk_chars: Column) -> Column:
            n_chunks = F.ceil(max_length / chunk_chars)

            def get_chunk(text: Column, length: Column, chunk_no: Column) -> Column:
                start, end = (
                    F.floor(length * i / n_chunks).cast("int")
                    for i in (chunk_no - 1, chunk_no)
                )
                return text.substr(start + 1, end - start)

            def add_chunk_distance(acc: Column, chunk_no: Column) -> Column:
                distance = F.levenshtein(
                    get_chunk(left, lengths[0], chunk_no),
                    get_chunk(right, lengths[1], chunk_no),
                )
                return F.when(acc > max_edits, acc).otherwise(acc + distance)

            return (max_length > chunk_chars) & (
                F.aggregate(
                    F.sequence(F.lit(1), n_chunks), F.lit(0), add_chunk_distance
                )
                <= max_edits
            )

        return (
            F.when(max_length - F.array_min(lengths) > max_edits, False)
            .when(
                lengths[0].between(CHUNK_CHARS[0], CHUNK_CHARS[-1])
                & _lacks_pieces(left, right, lengths, max_edits),
                False,
            )
            .when(F.exists(F.lit(list(CHUNK_CHARS)), is_similar_by_chunks), True)
            .when(_prefixes_differ(left, right, max_length, min_similarity), False)
            .otherwise(_edits(left, right, max_edits) >= 0)
        )

    # Bind the lengths to a lambda variable so they are computed once instead of once per chunk.
    return F.exists(F.array(F.array(F.length(left), F.length(right))), check_similarity)


def _lacks_pieces(
    left: Column, right: Column, lengths: Column, max_edits: Column
) -> Column:
    """Return whether over `max_edits` segments of `left` have no match in `right` within reach of that many edits."""
    # Shifting a segment costs edits, as does making up the remaining length difference after it.
    shift = F.shiftright(lengths[1] - lengths[0] - max_edits + 1, 1)

    def count_missing(pair: Column) -> Column:
        segments = (
            F.substring(pair[0], offset + 1, PIECE_CHARS)
            for offset in range(0, STRETCH_CHARS, PIECE_CHARS)
        )
        return sum((~pair[1].contains(segment)).cast("int") for segment in segments)

    def add_missing_count(acc: Column, start: Column) -> Column:
        search_window = right.substr(
            F.greatest(start + shift, F.lit(1)), max_edits + STRETCH_CHARS
        )
        pair = F.array(F.substring(left, start, STRETCH_CHARS), search_window)
        return F.when(acc > max_edits, acc).otherwise(
            acc + F.transform(F.array(pair), count_missing)[0]
        )

    return (
        F.aggregate(
            F.sequence(F.lit(1), lengths[0], F.lit(STRETCH_CHARS)),
            F.lit(0),
            add_missing_count,
        )
        > max_edits
    )


def _prefixes_differ(
    left: Column, right: Column, max_length: Column, min_similarity: float
) -> Column:
    """Return whether the prefixes alone rule out a match, at a tenth of the cost of a full comparison."""
    max_edits = _allowed_edits(max_length, min_similarity)
    short_bound, long_bound = (
        _head_edits(left, right, max_length, max_edits * chars)
        for chars in HEAD_CHARS_PER_EDIT
    )
    # Only try the longer prefixes if the shorter ones need more than half of the allowed edits.
    return F.exists(
        F.array(short_bound),
        lambda edits: (edits > max_edits)
        | (edits * 2 > max_edits) & (long_bound > max_edits),
    )


def _head_edits(
    left: Column, right: Column, max_length: Column, prefix_chars: Column
) -> Column:
    """Return a lower bound on the edit distance, using prefixes of about `prefix_chars` characters.

    Trimming the same number of characters from the end of both texts never increases their distance.
    """
    trim_chars = F.greatest(
        max_length - prefix_chars.cast("int") - PIECE_CHARS, F.lit(0)
    )
    prefixes = (F.left(text, F.length(text) - trim_chars) for text in (left, right))
    return _narrow_edits(
        *(F.regexp_replace(prefix, WIDE_CHAR, "?") for prefix in prefixes)
    )


def _edits(left: Column, right: Column, limit: Column) -> Column:
    """Return the edit distance, or -1 if it exceeds `limit`."""
    builtin_distance = F.call_function("levenshtein", left, right, limit)
    return F.when(_has_wide_chars(left, right), builtin_distance).otherwise(
        _narrow_edits(left, right, limit)
    )


def _narrow_edits(left: Column, right: Column, *limit: Column) -> Column:
    # Commons Lang ships with Spark and is faster than `levenshtein`, but counts non-BMP characters twice.
    method = F.lit("org.apache.commons.lang3.StringUtils"), F.lit(
        "getLevenshteinDistance"
    )
    return F.java_method(*method, left, right, *limit).cast("int")


def _has_wide_chars(left: Column, right: Column) -> Column:
    return left.rlike(WIDE_CHAR) | right.rlike(WIDE_CHAR)


def _allowed_edits(max_length: Column, min_similarity: float) -> Column:
    return F.floor(max_length * (1 - min_similarity) + 1e-6).cast("int")


def _has_similar_length(settings: FuzzyLines) -> Column:
    length = F.col("chars")
    other_length = F.col("other_chars")
    return F.abs(length - other_length) <= _allowed_edits(
        F.greatest(length, other_length), settings.min_similarity
    )


def _words(line: Column) -> Column:
    return F.regexp_extract_all(F.lower(line), F.lit(WORD), 0)


def _hashed_lines(docs: DataFrame, settings: FuzzyLines) -> DataFrame:
    texts = docs.select(identity(), "text")
    lines = texts.select(
        "document", F.posexplode_outer(F.split("text", "\n")).alias("line_no", "line")
    )
    hashed = with_columns_evaluated_once(
        with_columns_evaluated_once(lines, words=_words(F.col("line"))),
        hashes=F.transform("words", lambda word: F.xxhash64(word)),
        # UTF-32 is fixed-width, so n-grams can be sliced by byte offset without scanning from the start.
        points=F.encode(
            F.concat(F.lit(" "), F.array_join("words", " "), F.lit(" ")), "UTF-32"
        ),
    )
    # Deduplicate words, or a language's most frequent words would give all its long lines the same SimHash bits.
    lines_with_words = hashed.filter(F.size("hashes") > 0).withColumn(
        "votes", F.array_distinct("hashes")
    )
    return lines_with_words.select(
        # Include the normalized length so that pairs can be pruned before joining their texts.
        F.struct(
            "document",
            "line_no",
            (F.shiftright(F.length("points"), 2) - 2).alias("chars"),
        ).alias("place"),
        simhash(F.col("votes")).alias("fingerprint"),
        F.xxhash64("hashes").alias("wording_hash"),
        _anchors(F.col("points"), settings).alias("anchors"),
    )


def _anchors(points: Column, settings: FuzzyLines) -> Column:
    """Compute a padded line's anchors per size class, or null where neither it nor a longer match fits the class."""
    padded_length = F.shiftright(F.length(points), 2)

    def compute_class_anchors(config: Anchors, next_config: Anchors | None) -> Column:
        starts = F.sequence(
            F.lit(1),
            4 * F.greatest(padded_length - config.gram_chars, F.lit(0)) + 1,
            F.lit(4),
        )

        def hash_ngrams(text: Column) -> Column:
            return F.transform(
                starts,
                lambda start: F.xxhash64(
                    F.substring(text, start, 4 * config.gram_chars)
                ),
            )

        # Bind the bytes to a lambda variable so they are copied once instead of once per n-gram.
        ngram_hashes = F.transform(F.array(points), hash_ngrams)[0]
        in_size_class = (
            padded_length - 2 >= config.min_chars * settings.min_similarity - 1e-6
        )
        if next_config:
            in_size_class &= padded_length - 2 < next_config.min_chars
        return F.when(
            in_size_class,
            F.slice(F.array_distinct(F.sort_array(ngram_hashes)), 1, config.count),
        )

    return F.array(
        *map(compute_class_anchors, settings.anchors, [*settings.anchors[1:], None])
    )


def _anchor_prints(
    lines: DataFrame, settings: FuzzyLines, batch_chars: int
) -> DataFrame:
    """Build extra fingerprints per `wording_hash`, one for each large enough anchor set shared with another line."""

    def semi_join(df: DataFrame, keys: DataFrame) -> DataFrame:
        return df.join(
            materialize(keys).hint("shuffle_hash"), keys.columns, "left_semi"
        )

    def find_shared(batch: DataFrame) -> DataFrame:
        buckets = batch.groupBy("fingerprint").agg(
            F.count("*").alias("size"), F.bit_xor("wording_hash").alias("members")
        )
        return materialize(buckets.filter("size > 1").drop("size"))

    size_classes = lines.select(
        "wording_hash", F.posexplode("anchors").alias("size_class", "anchors")
    )
    anchors = size_classes.select(
        "wording_hash", "size_class", F.explode("anchors").alias("anchor")
    )
    # Most anchors are unique to one normalized line, so drop them before generating combinations.
    anchor_stats = anchors.groupBy("anchor").agg(
        (F.min("wording_hash") != F.max("wording_hash")).alias("several")
    )
    shared_anchors = semi_join(
        anchors, anchor_stats.filter("several").select("anchor")
    ).groupBy("wording_hash", "size_class")
    anchor_lists = materialize(
        shared_anchors.agg(F.sort_array(F.collect_set("anchor")).alias("anchors"))
    )
    batches = _waves(
        _anchor_sets(anchor_lists, settings), "lead", F.lit(PRINT_CHARS), batch_chars
    )
    # Deduplicate fingerprints that cover the same set of normalized lines.
    fingerprints = (
        union_all(map(find_shared, batches))
        .groupBy("members")
        .agg(F.min("fingerprint").alias("fingerprint"))
    )
    fingerprints = materialize(fingerprints.select("fingerprint"))
    return union_all(
        materialize(semi_join(batch.drop("lead"), fingerprints)) for batch in batches
    )


def _anchor_sets(anchor_lists: DataFrame, settings: FuzzyLines) -> DataFrame:
    """Hash each combination of `shared` anchors into a `fingerprint`, with its smallest anchor as `lead`."""
    set_sizes = [config.shared for config in settings.anchors]
    anchor_sets = anchor_lists.select(
        "*", F.posexplode("anchors").alias("at", "lead")
    ).withColumn("fingerprint", F.col("lead"))
    index = F.col("at")
    last_index = F.size("anchors") - 1
    for n_selected in range(1, max(set_sizes)):
        # A set that is already complete repeats its last anchor.
        is_complete = F.get(F.lit(set_sizes), F.col("size_class")) <= n_selected
        next_indices = F.when(is_complete, F.array(index)).otherwise(
            F.sequence(index + 1, last_index)
        )
        anchor_sets = anchor_sets.filter(is_complete | (index < last_index)).withColumn(
            "at", F.explode(next_indices)
        )
        anchor_sets = anchor_sets.withColumn(
            "fingerprint", F.xxhash64("fingerprint", F.get("anchors", index))
        )
    return anchor_sets.select("wording_hash", "fingerprint", "lead")


def _variants(
    docs: DataFrame,
    nodes: DataFrame,
    anchor_fingerprints: DataFrame,
    settings: FuzzyLines,
) -> DataFrame:
    """Return the first occurrence of each normalized line that is connected to an earlier one.

    Comparing all pairs in a large set of near duplicates would take quadratic time. A first pass checks a few likely
    edges per line, which connects most of the set. A second pass resolves the candidates still in different groups.

    Pairs can far outnumber lines, so they are verified in batches. Each batch shuffles about half as much text as the
    corpus contains and releases its shuffle data before the next one starts.
    """
    fingerprints = materialize(nodes.groupBy("fingerprint").count())
    cells = pigeonhole_cells(
        fingerprints.select("fingerprint"), settings.max_distance, settings.cell_size
    )
    distance = hamming_distance(F.col("a.fingerprint"), F.col("b.fingerprint"))
    has_neighbor = (F.col("a.cell") == F.col("b.cell")) & distance.between(
        1, settings.max_distance
    )
    cells = materialize(
        cells.alias("a").join(cells.alias("b"), has_neighbor, "left_semi")
    )
    candidate_fingerprints = (
        fingerprints.filter("count > 1")
        .select("fingerprint")
        .union(cells.select("fingerprint"))
    )

    simhash_candidates = nodes.join(candidate_fingerprints, "fingerprint", "left_semi")
    anchor_candidates = anchor_fingerprints.join(
        nodes.drop("fingerprint"), "wording_hash"
    )
    candidates = materialize(
        simhash_candidates.unionByName(anchor_candidates).select(
            "fingerprint", "node", "first_place.chars"
        )
    )
    texts = _with_line_text(docs, skew_safe_semi_join(nodes, candidates, "node"))
    batch_chars = _wave_chars(nodes)
    first_node_aggs = F.min("node").alias("other"), F.min_by("chars", "node").alias(
        "other_chars"
    )
    first_nodes = materialize(candidates.groupBy("fingerprint").agg(*first_node_aggs))

    initial_edges = _links(
        _likely_pairs(candidates, first_nodes, cells, settings),
        texts,
        settings,
        batch_chars,
    )
    roots = connected_components(initial_edges.select("node", "other"))
    grouped = candidates.join(roots, "node", "left").withColumn(
        "group", F.coalesce("root", "node")
    )
    grouped = materialize(grouped.drop("root"))
    group_sizes = grouped.groupBy("fingerprint", "group").count()
    large_groups = materialize(
        group_sizes.filter(F.col("count") > MAX_TILED_GROUP).drop("count")
    )

    tile_batches = _tiles(
        grouped.join(large_groups, large_groups.columns, "left_anti"),
        first_nodes,
        texts,
        settings,
        batch_chars,
    )
    edge_batches = [
        _verify_pairs(_paired_in_tiles(batch, settings), settings)
        for batch in tile_batches
    ]
    edge_batches += _links_outside_tiles(
        grouped, large_groups, cells, texts, settings, batch_chars
    )
    merged_roots = connected_components(
        union_all(edges.select("group", "other_group") for edges in edge_batches)
    )
    return nodes.join(roots.union(merged_roots), "node", "left_semi").select(
        "first_place"
    )


def _with_line_text(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Fetch each node's normalized text from its first occurrence."""
    entries = F.collect_list(F.struct("node", "first_place.line_no"))
    nodes_by_doc = nodes.groupBy("first_place.document").agg(entries.alias("wanted"))
    texts = join_texts(
        docs.select(identity(), "text"), nodes_by_doc, "document", "inner"
    )

    def add_normalized_text(entry: Column) -> Column:
        return entry.withField(
            "wording", F.array_join(_words(F.get("lines", entry["line_no"])), " ")
        )

    with_lines = with_columns_evaluated_once(texts, lines=F.split("text", "\n"))
    # A document's rows are already co-located, so including it in the key deduplicates them without another shuffle.
    node_texts = with_lines.select(
        "document", F.inline(F.transform("wanted", add_normalized_text))
    ).distinct()
    return materialize(node_texts.select("node", "wording"))


def _wave_chars(nodes: DataFrame) -> int:
    return max(
        (nodes.agg(F.sum("first_place.chars")).first()[0] or 0) // 2, MIN_WAVE_CHARS
    )


def _waves(
    df: DataFrame, key: str, row_chars: Column, batch_chars: int, at_least: int = 1
) -> list[DataFrame]:
    """Split rows by the hash of `key` into batches whose `row_chars` sum to roughly `batch_chars` at most."""
    n_batches = max(
        math.ceil((df.agg(F.sum(row_chars)).first()[0] or 0) / batch_chars), at_least
    )
    return [
        df.filter(F.pmod(F.xxhash64(key), n_batches) == batch_id)
        for batch_id in range(n_batches)
    ]


def _alias_for_self_join(df: DataFrame, *keys: str) -> DataFrame:
    """Prefix non-key columns with `other_` for a self-join on `keys`. The `node` column becomes `other`."""
    return df.toDF(
        *(
            name if name in keys else f"other_{name}".removesuffix("_node")
            for name in df.columns
        )
    )


def _likely_pairs(
    candidates: DataFrame,
    first_nodes: DataFrame,
    cells: DataFrame,
    settings: FuzzyLines,
) -> DataFrame:
    """Pair each node with its fingerprint's first node, and that node with its first Hamming neighbor in each cell."""
    members = F.sort_array(
        F.collect_list(F.struct("other", "other_chars", "fingerprint"))
    )

    def pair_with_first_neighbor(member: Column) -> Column:
        neighbors = F.filter(
            "members",
            lambda m: hamming_distance(m.fingerprint, member.fingerprint)
            <= settings.max_distance,
        )
        return (
            neighbors[0]
            .withField("node", member["other"])
            .withField("chars", member["other_chars"])
        )

    cell_members = (
        cells.join(first_nodes, "fingerprint")
        .groupBy("cell")
        .agg(members.alias("members"))
    )
    neighbor_pairs = cell_members.select(
        F.inline(F.transform("members", pair_with_first_neighbor))
    )
    return (
        candidates.join(first_nodes, "fingerprint")
        .unionByName(neighbor_pairs)
        .filter("node != other")
        .drop("fingerprint")
    )


def _tiles(
    grouped: DataFrame,
    first_nodes: DataFrame,
    texts: DataFrame,
    settings: FuzzyLines,
    batch_chars: int,
) -> list[DataFrame]:
    """Replicate nodes and their texts so that any two with the same fingerprint share a `tile`.

    A common phrase gives many unrelated lines the same fingerprint. They are hashed into blocks, and each pair of
    blocks forms a tile, so a text is shuffled once per block instead of once per pair. `first_nodes` are excluded
    because they have already been compared with every other node of their fingerprint.
    """
    compared = first_nodes.selectExpr("fingerprint", "other AS node")
    pending = materialize(grouped.join(compared, compared.columns, "left_anti"))
    bucket_stats = pending.groupBy("fingerprint").agg(
        F.count("*").alias("size"),
        (F.min("group") < F.max("group")).alias("mixed"),
        F.max("chars").alias("other_chars"),
        F.min("chars").alias("chars"),
    )
    mixed_buckets = bucket_stats.filter(
        F.col("mixed") & ((F.col("size") > 2) | _has_similar_length(settings))
    )
    mixed_buckets = mixed_buckets.select(
        "fingerprint", F.ceil(F.col("size") / settings.cell_size).alias("blocks")
    )
    node_cells = lookup(pending, mixed_buckets, "fingerprint", "inner").groupBy(
        "node", "group", "chars"
    )
    node_cells = node_cells.agg(
        F.sort_array(F.collect_set(F.struct("fingerprint", "blocks"))).alias("cells")
    )
    tile_assignments = (
        # Join the texts before batching, or every batch would shuffle all of them.
        materialize(join_texts(texts, node_cells, "node", "inner"))
        .selectExpr("*", "posexplode(cells) AS (at, cell)")
        .selectExpr(
            "*",
            "pmod(xxhash64(node), cell.blocks) AS block",
            "explode(sequence(0, cell.blocks - 1)) facing",
        )
        .selectExpr(
            "group",
            "chars",
            "wording",
            "slice(cells.fingerprint, 1, at) AS earlier",
            "block - facing AS side",
            "xxhash64(cell.fingerprint, least(block, facing), greatest(block, facing)) AS tile",
        )
    )
    return _waves(tile_assignments, "tile", F.col("chars") + PAIR_CHARS, batch_chars)


def _paired_in_tiles(tile_assignments: DataFrame, settings: FuzzyLines) -> DataFrame:
    """Return cross-group pairs with both texts, emitting each pair only for its smallest shared fingerprint."""
    # With `tile` as the only join key, both sides reuse the same shuffle.
    partitioned = repartition_for_compute(tile_assignments, "tile")
    pairs = partitioned.join(
        _alias_for_self_join(partitioned, "tile").hint("merge"), "tile"
    ).filter(_has_similar_length(settings))
    pairs = pairs.filter(
        "side + other_side = 0 AND group > other_group AND NOT arrays_overlap(earlier, other_earlier)"
    )
    return pairs.select(
        "group", "other_group", "chars", "other_chars", "wording", "other_wording"
    )


def _links_outside_tiles(
    grouped: DataFrame,
    large_groups: DataFrame,
    cells: DataFrame,
    texts: DataFrame,
    settings: FuzzyLines,
    batch_chars: int,
) -> list[DataFrame]:
    """Find cross-group edges that have an endpoint in `large_groups` or connect close but unequal fingerprints.

    Nodes are clustered around a `center`. Each large group forms a cluster around the group's first node, and every
    other node is a singleton. By the triangle inequality, the edit distance between two nodes is at least the distance
    between their centers minus both nodes' radii, so one comparison of the centers prunes most cluster pairs entirely.
    """
    cells = cells.union(
        large_groups.selectExpr("fingerprint", "fingerprint AS cell").distinct()
    )
    centers = large_groups.withColumn("center", F.col("group"))
    members = skew_safe_semi_join(grouped, cells, "fingerprint").join(
        centers, large_groups.columns, "left"
    )
    members = materialize(members.withColumn("center", F.coalesce("center", "node")))
    cluster_pairs = _met_circles(members, cells, settings)
    batches = _waves(
        cluster_pairs,
        "other_center",
        F.col("longest") + PAIR_CHARS,
        batch_chars,
        at_least=0,
    )
    if not batches:
        return []
    texts = materialize(
        skew_safe_semi_join(
            texts, members.selectExpr("explode(array(node, center)) AS node"), "node"
        )
    )
    members = materialize(_with_radius(members, texts))
    cluster_radii = materialize(
        members.groupBy("center").agg(F.max("radius").alias("reach"))
    )

    def find_edges(batch: DataFrame) -> list[DataFrame]:
        return [
            _links(
                _find_pairs_within_radii(batch, members, cluster_radii, texts),
                texts,
                settings,
                batch_chars,
            )
        ]

    return [
        materialize_results(texts.sparkSession, partial(find_edges, batch))[0]
        for batch in batches
    ]


def _met_circles(
    members: DataFrame, cells: DataFrame, settings: FuzzyLines
) -> DataFrame:
    """Return close cross-group cluster pairs not covered by tiles, with their edit distance limit as `allowed`."""
    clusters = members.groupBy("fingerprint", "group", "center").agg(
        F.count("*").alias("size"),
        F.min("chars").alias("shortest"),
        F.max("chars").alias("longest"),
    )
    is_tiled = F.expr(f"cell = fingerprint AND size <= {MAX_TILED_GROUP}")
    clusters = materialize(
        cells.join(clusters, "fingerprint").withColumn("tiled", is_tiled)
    )
    return (
        clusters.filter("NOT tiled")
        .join(_alias_for_self_join(clusters, "cell"), "cell")
        .withColumn(
            "allowed",
            _allowed_edits(
                F.greatest("longest", "other_longest"), settings.min_similarity
            ),
        )
        .filter(
            hamming_distance(F.col("fingerprint"), F.col("other_fingerprint"))
            <= settings.max_distance
        )
        .filter("cell = fingerprint OR fingerprint != other_fingerprint")
        .filter("group > other_group OR other_tiled AND group != other_group")
        .filter(
            "greatest(shortest - other_longest, other_shortest - longest) <= allowed"
        )
    )


def _with_radius(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Add `radius`, an upper bound on the edit distance from each node to its cluster center."""
    node_center_pairs = (
        members.filter("node != center")
        .selectExpr("node", "center AS other")
        .distinct()
    )
    distance = _edits(
        F.col("wording"), F.col("other_wording"), F.lit(MAX_COUNTED_EDITS)
    )
    radii = with_columns_evaluated_once(
        _with_texts(node_center_pairs, texts), edits=distance
    ).selectExpr(
        "node",
        "other AS center",
        "if(edits < 0, greatest(length(wording), length(other_wording)), edits) AS radius",
    )
    return members.join(radii, ["node", "center"], "left").fillna(0, "radius")


def _find_pairs_within_radii(
    cluster_pairs: DataFrame,
    members: DataFrame,
    cluster_radii: DataFrame,
    texts: DataFrame,
) -> DataFrame:
    """Expand `cluster_pairs` into the member pairs that the triangle inequality cannot rule out."""
    centers = cluster_pairs.groupBy("center", "other_center").agg(
        F.max("allowed").alias("allowed")
    )
    centers = centers.join(cluster_radii, "center").join(
        _alias_for_self_join(cluster_radii), "other_center"
    )
    centers = centers.withColumnsRenamed({"center": "other", "other_center": "node"})
    text_pair = (F.col("wording"), F.col("other_wording"))
    threshold = F.expr("allowed + reach + other_reach")
    max_length = F.greatest(*map(F.length, text_pair))
    # Skip pruning for pairs of singletons, and for long texts whose center distance cannot exceed the threshold.
    can_prune = F.expr("reach + other_reach > 0") & (
        (max_length <= CHUNK_CHARS[-1]) | (threshold < max_length)
    )
    lower_bound = F.when(
        can_prune,
        _head_edits(*text_pair, max_length, threshold * HEAD_CHARS_PER_EDIT[-1]),
    ).otherwise(0)
    close_centers = with_columns_evaluated_once(
        _with_texts(centers, texts), gap=lower_bound - F.col("allowed")
    ).filter("gap <= reach + other_reach")
    close_centers = materialize(
        close_centers.selectExpr(
            "other AS center", "node AS other_center", "gap", "other_reach"
        )
    )
    left_keys = ["fingerprint", "center"]
    right_keys = ["other_fingerprint", "other_center"]
    return (
        cluster_pairs.select(*left_keys, *right_keys)
        .join(close_centers, ["center", "other_center"])
        .distinct()
        .join(members, left_keys)
        .filter("gap <= radius + other_reach")
        .join(_alias_for_self_join(members), right_keys)
        .filter("gap <= radius + other_radius")
        .select("node", "other", "group", "other_group", "chars", "other_chars")
    )


def _links(
    pairs: DataFrame, texts: DataFrame, settings: FuzzyLines, batch_chars: int
) -> DataFrame:
    """Return the pairs whose `node` and `other` have similar normalized texts."""
    pairs = materialize(pairs.filter(_has_similar_length(settings)).distinct())
    batches = _waves(pairs, "node", F.col("other_chars") + PAIR_CHARS, batch_chars)
    return union_all(
        _verify_pairs(_with_texts(batch, texts), settings) for batch in batches
    )


def _with_texts(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    # Join on the later node last to avoid skew: comparisons against a group's first node spread across all tasks.
    return pairs.join(texts.toDF("other", "other_wording"), "other").join(texts, "node")


def _verify_pairs(pairs: DataFrame, settings: FuzzyLines) -> DataFrame:
    """Materialize the pairs whose `wording` and `other_wording` are similar, dropping both text columns."""
    texts = (F.col("wording"), F.col("other_wording"))
    max_length = F.greatest("chars", "other_chars")
    max_edits = _allowed_edits(max_length, settings.min_similarity)
    is_long = max_length > CHUNK_CHARS[-1]
    # Try a tighter limit first: cost grows with the limit, and most matches need far fewer edits than are allowed.
    within_tight_limit, within_full_limit = (
        _narrow_edits(*texts, limit) >= 0
        for limit in ((max_edits / 3).cast("int"), max_edits)
    )
    is_similar = (
        F.when(
            ~is_long & _prefixes_differ(*texts, max_length, settings.min_similarity),
            False,
        )
        .when(
            is_long | _has_wide_chars(*texts),
            are_similar(*texts, settings.min_similarity),
        )
        .otherwise(within_tight_limit | within_full_limit)
    )
    return materialize(pairs.filter(is_similar).drop("wording", "other_wording"))
