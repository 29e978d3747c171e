"""Average cover image colors and nearest-neighbor search by color."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tonearm.functions.catalog_fields import track_recordings
from tonearm.functions.ids import seeded_hash
from tonearm.operators.actions import DEFAULT_PAGE_SIZE, filter_valid_actions
from tonearm.operators.ranking import top_k
from tonearm.operators.skew import lookup, repartition_for_compute
from tonearm.sources.scratch import materialize

CHANNELS = ("red", "green", "blue")
COVER_KEY = ["release_mbid", "caa_id"]
SHORTLIST_FACTOR = 4
SEARCHES_PER_TASK = 50

# Side lengths of the nested grids over the RGB cube. Each cell contains 4 x 4 x 4 cells of the next grid.
_CELL_SIDES = (64, 16, 4, 1)


def cover_colors(releases: DataFrame) -> DataFrame:
    """Compute the mean color of each grayscale or RGB cover, rounded half up. Gray is copied to all channels."""
    unique_covers = "filter(covers, (cover, place) -> array_position(covers.caa_id, cover.caa_id) = place + 1)"
    decodable = (
        releases.selectExpr("release_mbid", f"inline({unique_covers})")
        .withColumn("pixels", F.array_compact("pixels"))
        .filter(
            "channels IN (1, 3) AND size(pixels) > 0 AND try_mod(size(pixels), channels) = 0"
        )
        .withColumn("area", F.expr("size(pixels) DIV channels"))
    )

    def channel_mean_sql(channel: int) -> str:
        indices = f"sequence({channel} % channels, size(pixels) - 1, channels)"
        return f"int((2 * aggregate({indices}, 0L, (total, place) -> total + pixels[place]) + area) DIV (2 * area))"

    means = (
        f"{channel_mean_sql(channel)} AS {name}"
        for channel, name in enumerate(CHANNELS)
    )
    return decodable.selectExpr(*COVER_KEY, "is_front", "uploaded", *means)


def front_cover_colors(releases: DataFrame) -> DataFrame:
    """Return the mean colors of front covers, the only covers used for display and search."""
    return cover_colors(releases).filter("is_front").select(*COVER_KEY, *CHANNELS)


def reconcile_colors(stored: DataFrame, wanted: DataFrame) -> DataFrame:
    """Diff the tables, setting each cover's `change` to added, removed or kept. Stored colors are never updated."""
    joined = stored.alias("stored").join(wanted.alias("wanted"), COVER_KEY, "full")
    return joined.selectExpr(
        *COVER_KEY,
        "CASE WHEN stored.red IS NULL THEN 'added' WHEN wanted.red IS NULL THEN 'removed' ELSE 'kept' END AS change",
        *(f"coalesce(stored.{name}, wanted.{name}) AS {name}" for name in CHANNELS),
    )


def hex_color() -> Column:
    """Format the row's color as six lowercase hex digits."""
    return F.format_string("%02x%02x%02x", *CHANNELS)


def _grid_cell(side: str) -> Column:
    """Return the grid cell containing the row's color, identified by side length and minimum corner."""
    corner = ", ".join(f"{name} - {name} % {side} AS {name}" for name in CHANNELS)
    return F.expr(f"struct({side} AS side, {corner})").alias("cell")


def _refine_cells(
    searches: DataFrame, cell_counts: DataFrame, side: int, tasks: int
) -> DataFrame:
    """Subdivide each search's candidate cells and prune sub-cells that cannot contain one of its nearest covers.

    Accumulating cover counts in order of farthest-corner distance until there are enough gives an upper bound on the
    search radius. Sub-cells entirely outside it are pruned. Each window partition is bounded by the RGB cube's size.
    """
    offsets = ("int(part DIV 16)", "int(part DIV 4 % 4)", "part % 4")
    corner = ", ".join(
        f"cell.{name} + {offset} * {side} AS {name}"
        for name, offset in zip(CHANNELS, offsets)
    )
    subcells = searches.selectExpr("search", "cell", "explode(sequence(0, 63)) AS part")
    occupied = subcells.selectExpr(
        "search", f"struct({side} AS side, {corner}) AS cell"
    ).join(cell_counts, "cell")
    occupied = repartition_for_compute(occupied, "search", tasks=tasks)

    bounds = [
        (
            f"(cell.{name} - search.{name})",
            f"(cell.{name} + {side - 1} - search.{name})",
        )
        for name in CHANNELS
    ]
    min_dist_sq = F.expr(
        " + ".join(f"pow(greatest({low}, -{high}, 0), 2)" for low, high in bounds)
    )
    max_dist_sq = F.expr(
        " + ".join(f"pow(greatest(-{low}, {high}), 2)" for low, high in bounds)
    )
    w = Window.partitionBy("search")
    has_enough = F.sum("covers").over(w.orderBy(max_dist_sq)) >= F.col("search.wanted")
    cells = occupied.withColumn("radius", F.when(has_enough, max_dist_sq)).withColumn(
        "radius", F.min("radius").over(w)
    )
    return cells.filter(F.isnull("radius") | (min_dist_sq <= F.col("radius"))).select(
        "search", "cell"
    )


def nearest_covers(searches: DataFrame, colors: DataFrame) -> DataFrame:
    """Find the exact k nearest covers for each distinct `search`, a struct of red, green, blue and wanted (k).

    Candidates are pruned using cover counts on progressively finer grids, so only nearby covers are compared.
    """
    max_k, num_searches = searches.selectExpr(
        "zeroifnull(max(search.wanted))", "count(DISTINCT search)"
    ).first()
    tiebreakers = ["caa_id", "release_mbid"]
    candidates = materialize(top_k(colors, CHANNELS, tiebreakers, max_k).drop("rank"))
    per_grid = candidates.withColumn("side", F.explode(F.lit(list(_CELL_SIDES))))
    cell_counts = per_grid.groupBy(_grid_cell("side")).agg(F.count("*").alias("covers"))

    root_cell = F.expr("struct(256 AS side, 0 AS red, 0 AS green, 0 AS blue)")
    cells = searches.select("search").distinct().withColumn("cell", root_cell)
    for side in _CELL_SIDES:
        cells = _refine_cells(
            cells, cell_counts, side, num_searches // SEARCHES_PER_TASK
        )

    distance = F.expr(
        "sqrt("
        + " + ".join(f"pow({name} - search.{name}, 2)" for name in CHANNELS)
        + ")"
    )
    neighbors = cells.join(candidates.select("*", _grid_cell("1")), "cell").withColumn(
        "distance", distance
    )
    ranked = top_k(
        neighbors.select("search", *COVER_KEY, "distance"),
        ["search"],
        ["distance", *tiebreakers],
        max_k,
    )
    return ranked.filter("rank <= search.wanted")


def find_by_color(
    actions: DataFrame, colors: DataFrame, releases: DataFrame, seed: int
) -> DataFrame:
    """Shortlist the nearest covers per color request and flag a seeded sample of the requested size as `picked`."""
    size = f"coalesce(item_count, {DEFAULT_PAGE_SIZE})"
    color = ", ".join(
        f"int(conv(substr(label, {2 * i + 1}, 2), 16, 10)) AS {name}"
        for i, name in enumerate(CHANNELS)
    )
    requests = (
        filter_valid_actions(actions, "find_color")
        .selectExpr(
            "action_id",
            f"{size} AS size",
            f"struct({color}, {SHORTLIST_FACTOR}L * {size} AS wanted) AS search",
        )
        .filter("size > 0")
    )
    sample_window = Window.partitionBy("action_id").orderBy(
        seeded_hash(seed, "action_id", *COVER_KEY), "rank"
    )
    shortlists = lookup(requests, nearest_covers(requests, colors), "search", "inner")
    shortlists = shortlists.withColumn(
        "picked", F.row_number().over(sample_window) <= F.col("size")
    )
    release_details = releases.select(
        "release_mbid",
        F.col("name").alias("release_name"),
        track_recordings().alias("recording_mbids"),
    )
    return shortlists.join(release_details, "release_mbid").select(
        "action_id",
        "rank",
        "caa_id",
        "release_mbid",
        "release_name",
        "recording_mbids",
        "distance",
        "picked",
    )
