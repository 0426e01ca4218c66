"""Fleet-wide reports on the shared map grid: heat maps, traffic, hot spots, zones and sites."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    isnotnull,
    lit,
    sqrt,
    stddev_pop,
    try_divide,
    when,
)

from fleetgrid.functions.clock import utc_hour, utc_weekday
from fleetgrid.functions.geo import (
    CELLS_PER_DEGREE,
    TILES_PER_DEGREE,
    neighbour_offsets,
    square,
    encode_square_id,
    decode_square_id,
)
from fleetgrid.functions.positions import is_moving
from fleetgrid.operators.boxes import CORNERS
from fleetgrid.operators.fixes import map_points, track_points
from fleetgrid.operators.graphs import connected_components
from fleetgrid.operators.nearest import latest_positions, find_nearest_positions
from fleetgrid.operators.ranking import (
    LOWER_MEDIAN,
    UPPER_MEDIAN,
    compute_order_statistics,
)
from fleetgrid.operators.rectangles import RectangleIndex
from fleetgrid.operators.siting import cluster_sites
from fleetgrid.operators.skew import with_group_totals
from fleetgrid.sources.scratch import stage
from fleetgrid.sources.tables import TableReader


def compute_cell_usage(points_df: DataFrame) -> DataFrame:
    """Count the points (``ct``) and distinct ``devices`` in each non-empty map cell."""
    grouped_by_cell = points_df.withColumns(square(CELLS_PER_DEGREE)).groupBy("x", "y")
    return grouped_by_cell.agg(
        count("*").alias("ct"), count_distinct("device").alias("devices")
    )


def build_heatmap_pyramid(points_df: DataFrame, zooms: int) -> DataFrame:
    """Count points and distinct devices per cell at each ``zoom``; a cell covers four cells of the level below.

    Points are pre-aggregated to one row per device and base cell before being exploded across zoom levels.
    """
    base_counts_df = (
        points_df.withColumns(square(CELLS_PER_DEGREE))
        .groupBy("device", "x", "y")
        .count()
    )
    return (
        base_counts_df.withColumn("zoom", explode(lit(list(range(zooms)))))
        .selectExpr(
            "zoom",
            "shiftright(x, zoom) AS x",
            "shiftright(y, zoom) AS y",
            "device",
            "count",
        )
        .groupBy("zoom", "x", "y")
        .agg(F.sum("count").alias("ct"), count_distinct("device").alias("devices"))
    )


def compute_weekly_traffic(track_points_df: DataFrame) -> DataFrame:
    """Compute point, device and moving-point counts and the exact median moving speed per tile, weekday and hour."""
    group_keys = ["x", "y", "week_day", "day_hour"]
    binned_df = track_points_df.withColumns(
        {
            **square(TILES_PER_DEGREE),
            "week_day": utc_weekday("gps_time"),
            "day_hour": utc_hour("gps_time"),
        }
    )
    usage_df = binned_df.groupBy(*group_keys).agg(
        count("*").alias("ct"),
        count_distinct("device").alias("devices"),
        count_if(is_moving()).alias("moving"),
    )
    medians_df = compute_order_statistics(
        binned_df.filter(is_moving()),
        group_keys,
        "speed_kmh",
        lower=LOWER_MEDIAN,
        upper=UPPER_MEDIAN,
    )
    return usage_df.join(
        medians_df.selectExpr(*group_keys, "(lower + upper) / 2 AS median_kmh"),
        group_keys,
        "left",
    )


def score_hotspots(points_df: DataFrame) -> DataFrame:
    """Compute the Getis-Ord Gi* z-score of device counts over each non-empty cell's 3x3 neighbourhood."""
    staged_cells = stage(
        compute_cell_usage(points_df).drop("ct"),
        mean=avg("devices"),
        spread=stddev_pop("devices"),
    )
    is_centre_cell = (col("dx") == 0) & (col("dy") == 0)
    neighbourhoods_df = (
        staged_cells.frame.select("*", inline(neighbour_offsets(1)))
        .groupBy((col("x") + col("dx")).alias("x"), (col("y") + col("dy")).alias("y"))
        .agg(
            F.max(when(is_centre_cell, col("devices"))).alias("devices"),
            count("*").alias("near_cells"),
            F.sum("devices").alias("near_sum"),
        )
        .filter(isnotnull("devices"))
    )
    near_cells = col("near_cells")
    deviation = col("near_sum") - lit(staged_cells.measures["mean"]) * near_cells
    std_error = lit(staged_cells.measures["spread"]) * sqrt(
        try_divide(
            near_cells * (staged_cells.rows - near_cells), lit(staged_cells.rows - 1)
        )
    )
    return neighbourhoods_df.withColumn("z_score", try_divide(deviation, std_error))


def compute_zone_usage(points_df: DataFrame, zones_df: DataFrame) -> DataFrame:
    """Count the points and distinct devices in each zone, deduplicating identical bounds before the spatial join."""
    rectangles_df = zones_df.groupBy(*CORNERS).agg(F.min("zone_id").alias("rectangle"))
    matched_df = RectangleIndex.of(rectangles_df).containing(
        points_df.select("device", "lon", "lat")
    )
    usage_df = matched_df.groupBy("rectangle").agg(
        count("*").alias("ct"), count_distinct("device").alias("devices")
    )
    zone_counts_df = zones_df.join(
        rectangles_df.join(usage_df, "rectangle"), list(CORNERS), "left"
    )
    return zone_counts_df.select("zone_id", "ct", "devices").fillna(
        0, ["ct", "devices"]
    )


def find_busy_regions(points_df: DataFrame, min_devices: int) -> DataFrame:
    """Label each cell with at least ``min_devices`` devices with its connected region, including diagonal neighbours."""
    busy_cells_df = stage(
        compute_cell_usage(points_df)
        .filter(col("devices") >= min_devices)
        .withColumn("node", encode_square_id())
    ).frame
    candidate_edges_df = busy_cells_df.select("*", inline(neighbour_offsets(1))).select(
        col("node").alias("a"),
        encode_square_id(col("x") + col("dx"), col("y") + col("dy")).alias("b"),
    )
    edges_df = candidate_edges_df.filter("a < b").join(
        busy_cells_df.selectExpr("node AS b"), "b", "semi"
    )
    labelled_df = busy_cells_df.join(connected_components(edges_df), "node", "left")
    members_df = stage(
        labelled_df.withColumn("component", coalesce("component", "node"))
    ).frame
    totals_df = with_group_totals(
        members_df,
        ["component"],
        first=F.min("node"),
        region_cells=count("*"),
        region_points=F.sum("ct"),
    )
    return totals_df.select(
        "x", "y", *decode_square_id("first", "region_"), "region_cells", "region_points"
    )


def get_site_centres(zones_df: DataFrame) -> DataFrame:
    """Return the ``centre`` of each site zone that has in-range coordinates and a positive area."""
    sites_df = (
        zones_df.filter("zone_kind = 'site'")
        .filter("-180 <= lo_lon AND lo_lon < hi_lon AND hi_lon <= 180")
        .filter("-90 <= lo_lat AND lo_lat < hi_lat AND hi_lat <= 90")
    )
    return sites_df.selectExpr(
        "zone_id",
        "struct((lo_lon + hi_lon) / 2 AS lon, (lo_lat + hi_lat) / 2 AS lat) AS centre",
    )


def fleet_heatmap_pyramid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a heat map of both collections at seven zoom levels."""
    return build_heatmap_pyramid(
        map_points(TableReader(spark, data_dir).all_positions()), zooms=7
    )


def traffic_by_week_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report traffic volume and median speed per map tile, weekday and hour."""
    return compute_weekly_traffic(
        track_points(TableReader(spark, data_dir).flat_fixes())
    )


def hotspot_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each cell's neighbourhood against average usage, to distinguish hot spots from isolated busy cells."""
    return score_hotspots(map_points(TableReader(spark, data_dir).flat_fixes()))


def zone_point_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the points and devices in every named zone."""
    reader = TableReader(spark, data_dir)
    return compute_zone_usage(map_points(reader.flat_fixes()), reader.read("map_zones"))


def busy_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge adjacent cells used by at least three devices into regions of activity."""
    return find_busy_regions(
        map_points(TableReader(spark, data_dir).flat_fixes()), min_devices=3
    )


def nearest_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the three nearest vehicles within 50 km of each site, by last known position."""
    reader = TableReader(spark, data_dir)
    positions_df = latest_positions(track_points(reader.flat_fixes()))
    return find_nearest_positions(
        get_site_centres(reader.read("map_zones")),
        positions_df,
        "zone_id",
        limit=3,
        max_metres=50_000,
    )


def service_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place twelve service sites near the cells that the fleet uses, and assign each cell to one."""
    cells_df = compute_cell_usage(
        map_points(TableReader(spark, data_dir).flat_fixes())
    ).drop("ct")
    return cluster_sites(cells_df, weight="devices", sites=12)
