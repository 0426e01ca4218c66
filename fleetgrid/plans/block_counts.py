"""Main jobs: count each device's points per block of a grid over its bounding box."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, when

from fleetgrid import schemas
from fleetgrid.functions.grid import Steps
from fleetgrid.functions.positions import ZeroRule, rejection_reason
from fleetgrid.operators.blocks import BLOCK_COLUMNS, Grids, count_points_per_block
from fleetgrid.operators.boxes import compute_trimmed_boxes
from fleetgrid.operators.fixes import (
    flat_fixes,
    nested_positions,
    points,
    select_rejected_fixes,
)
from fleetgrid.operators.listings import (
    JSON_BRACKETS,
    STRIP_SCHEMA,
    Listings,
    validate_listing_size,
)
from fleetgrid.session import run_concurrently
from fleetgrid.sources.stores import Store
from fleetgrid.sources.tables import TableReader

TOWN_STEPS = Steps(lon=0.02, lat=0.01)
STREET_STEPS = Steps(lon=0.0002, lat=0.0001)
TRIM_DIVISOR = 100


def count_nested_collection(
    spark: SparkSession,
    source: Store,
    target: Store,
    quarantine: Store,
    *,
    lon_step: float,
    lat_step: float,
    zero_rule: ZeroRule = ZeroRule.AXIS,
    strips: Store | None = None,
) -> DataFrame:
    """Overwrite ``target`` with the block counts for a collection of nested uploads and return the result."""
    steps = Steps(lon_step, lat_step)
    fixes_df = source.snapshot(
        nested_positions(source.read(spark, schemas.NESTED_DOCUMENTS))
    )
    return publish_block_counts(fixes_df, steps, zero_rule, target, quarantine, strips)


def count_flat_collection(
    spark: SparkSession,
    source: Store,
    target: Store,
    quarantine: Store,
    lon_step: float,
    lat_step: float,
    zero_rule: ZeroRule = ZeroRule.AXIS,
    strips: Store | None = None,
) -> DataFrame:
    """Overwrite ``target`` with the block counts for a collection of flat documents and return the result."""
    steps = Steps(lon_step, lat_step)
    fixes_df = source.snapshot(flat_fixes(source.read(spark, schemas.FLAT_DOCUMENTS)))
    return publish_block_counts(fixes_df, steps, zero_rule, target, quarantine, strips)


def publish_block_counts(
    fixes_df: DataFrame,
    steps: Steps,
    zero_rule: ZeroRule,
    target: Store,
    quarantine: Store,
    strips: Store | None = None,
) -> DataFrame:
    """Write one document per device with valid points, and quarantine invalid fixes with a rejection reason.

    Each document has ``device`` and ``blocks``, the JSON string ``[[[b_lon, b_lat], ct], ...]`` for the
    full grid, including empty blocks. A device whose points all have the same longitude or latitude has
    no blocks and gets ``[]``. The same JSON is written to ``strips`` in bounded-size chunks for ``Listings``.

    Devices are never dropped. If a JSON string would exceed 2 GiB, a ``ValueError`` naming the device is
    raised before ``target`` is modified.
    """
    spark = fixes_df.sparkSession
    points_df = points(fixes_df, zero_rule)
    grids = validate_listing_size(Grids.around(points_df, steps))
    listings, _ = run_concurrently(
        spark,
        lambda: Listings.build(
            grids,
            grids.count(points_df),
            JSON_BRACKETS,
            strips or Store.scratch(spark, "strips"),
        ),
        lambda: quarantine.replace(
            select_rejected_fixes(fixes_df, rejection_reason(zero_rule))
        ),
    )
    return listings.replace(target)


def block_count_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nested collection's points per block, and parse the stored JSON into one row per block."""
    source, (target, quarantine, strips) = TableReader(spark, data_dir).store(
        "location_data"
    ), _create_result_stores(spark)
    step_kwargs = {"lon_step": TOWN_STEPS.lon, "lat_step": TOWN_STEPS.lat}
    count_nested_collection(
        spark, source, target, quarantine, **step_kwargs, strips=strips
    )
    return Listings(strips.read(spark, STRIP_SCHEMA), JSON_BRACKETS).blocks()


def block_count_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the flat collection's points per block, and return the stored documents with their totals.

    The JSON is read from the stored strips, since re-parsing a very large document would need many times its size in memory.
    """
    source, (target, quarantine, strips) = TableReader(spark, data_dir).store(
        "device_data"
    ), _create_result_stores(spark)
    count_flat_collection(
        spark, source, target, quarantine, TOWN_STEPS.lon, TOWN_STEPS.lat, strips=strips
    )
    return Listings(strips.read(spark, STRIP_SCHEMA), JSON_BRACKETS).documents()


def block_count_sparse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-empty blocks at street resolution, where full grids are far too large to materialize."""
    return count_points_per_block(
        points(TableReader(spark, data_dir).flat_fixes()), STREET_STEPS
    )


def block_count_all_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-empty blocks across both collections, deduplicating fixes that were resent or stored twice.

    The deduplication key is device, time and position. Points without a timestamp are never deduplicated.
    """
    points_df = points(TableReader(spark, data_dir).all_fixes())
    null_time_keys = [
        when(isnull("gps_time"), col(name)).alias(name)
        for name in ("source", "doc_id", "pos")
    ]
    deduplicated_df = points_df.select(
        "device", "gps_time", "lon", "lat", *null_time_keys
    ).distinct()
    return Grids.around(points_df, TOWN_STEPS).occupied(deduplicated_df)


def block_count_trimmed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all grid blocks over each device's bounding box, trimmed by 1% per side to exclude outliers."""
    points_df = points(TableReader(spark, data_dir).flat_fixes())
    grids = Grids.over(compute_trimmed_boxes(points_df, TRIM_DIVISOR), TOWN_STEPS)
    return grids.all_blocks(grids.count(points_df)).select(*BLOCK_COLUMNS)


def _create_result_stores(spark: SparkSession) -> tuple[Store, Store, Store]:
    return (
        Store.scratch(spark, "counts", "json"),
        Store.scratch(spark, "quarantine"),
        Store.scratch(spark, "strips"),
    )
