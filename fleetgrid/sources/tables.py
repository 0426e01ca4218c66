"""Readers for the tracking service's tables, stored as ``<name>.parquet`` in one directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from fleetgrid import schemas
from fleetgrid.operators.fixes import flat_fixes, nested_fixes, nested_positions
from fleetgrid.sources.stores import Store

TABLE_SCHEMAS = {
    "device_data": schemas.FLAT_DOCUMENTS,
    "location_data": schemas.NESTED_DOCUMENTS,
    "point_files": schemas.TEXT_FILES,
    "box_files": schemas.TEXT_FILES,
    "dump_lines": schemas.NUMBERED_LINES,
    "device_owners": schemas.DEVICE_OWNERS,
    "friend_links": schemas.FRIEND_LINKS,
    "block_requests": schemas.BLOCK_REQUESTS,
    "map_zones": schemas.MAP_ZONES,
    "watch_data": schemas.FLAT_DOCUMENTS,
    "day_reviews": schemas.DAY_REVIEWS,
}


@dataclass(frozen=True)
class TableReader:
    """Reads the tables in ``data_dir`` with their declared schemas."""

    spark: SparkSession
    data_dir: str

    def store(self, table_name: str) -> Store:
        """Return the Parquet store for a table."""
        return Store.parquet(f"{self.data_dir}/{table_name}.parquet")

    def read(self, table_name: str) -> DataFrame:
        """Read a table with its declared schema."""
        return self.store(table_name).read(self.spark, TABLE_SCHEMAS[table_name])

    def flat_fixes(self) -> DataFrame:
        """Read the fixes from the flat collection."""
        return flat_fixes(self.read("device_data"))

    def nested_fixes(self) -> DataFrame:
        """Read the fixes from the nested collection."""
        return nested_fixes(self.read("location_data"))

    def nested_positions(self) -> DataFrame:
        """Read the fixes from the nested collection without the time and speed columns."""
        return nested_positions(self.read("location_data"))

    def all_positions(self) -> DataFrame:
        """Union the fixes from both collections without the time and speed columns."""
        nested_df = self.nested_positions()
        return nested_df.unionByName(self.flat_fixes().select(*nested_df.columns))

    def all_fixes(self) -> DataFrame:
        """Union the fixes from both collections without deduplicating; a fix stored in both appears twice."""
        return self.nested_fixes().unionByName(self.flat_fixes())
