"""Serialize all blocks of a grid with their counts as a text listing: ``[[[b_lon, b_lat], ct], ...]``.

A single outlier fix can make a listing gigabytes long, so it is built, stored and parsed in grid strips, each with
its own indexes. Strips are only concatenated in the last step, and text output streams them without buffering.
"""

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    concat_ws,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    sort_array,
    split,
    struct,
    to_json,
    when,
)

from fleetgrid.functions.columns import evaluate_once
from fleetgrid.operators.blocks import Grids, indexes_in_strip
from fleetgrid.sources.folders import Folder, create_marker_writer
from fleetgrid.sources.stores import Store

JSON_BRACKETS = "[]"
TUPLE_BRACKETS = "()"

STRIP_SCHEMA = (
    "grid bigint, device string, first_i bigint, first_j bigint, n_i bigint, n_j bigint, is_last boolean, "
    "counted bigint, entries string, bytes int"
)

# The JVM's maximum string size, which limits both writing and reading.
LONGEST_STRING_BYTES = 2**31 - 2**16

_ROW_GROUPS = {
    "parquet.block.size": str(4 << 20),
    "parquet.page.size.row.check.max": "100",
}
_ROW_NUMBERS_PER_PARTITION = 2**33
_SHORTEST_ENTRY_BYTES = len("[[1.0, 1.0], 0], ")
_LONGEST_ENTRY_BYTES = len(
    f"[[{-2.2250738585072014e-308}, {-2.2250738585072014e-308}], {2**63}], "
)


def validate_string_length(sizes: DataFrame, length: Column) -> None:
    """Raise ``ValueError``, naming up to ten devices, if any row's ``length`` exceeds the JVM string limit."""
    if (
        oversized_devices := sizes.filter(length > LONGEST_STRING_BYTES)
        .select("device")
        .distinct()
        .sort("device")
        .take(10)
    ):
        raise ValueError(
            f"the grid of device {', '.join(repr(row.device) for row in oversized_devices)} needs a text of over 2 GiB; "
            "take larger steps, remove its stray fixes, or count only the non-empty blocks"
        )


@dataclass(frozen=True)
class Listings:
    """Grid listings stored as ``strips``, each with its ``entries`` serialized using the given ``brackets``."""

    strips: DataFrame
    brackets: str

    @classmethod
    def build(
        cls, grids: Grids, counts: DataFrame, brackets: str, store: Store
    ) -> "Listings":
        """Serialize the strips and write them to a store. Each edge is formatted once per strip, not once per block.

        Raises ``ValueError``, before the store is modified, if a grid's listing exceeds the JVM string limit.
        """
        left, right = brackets
        formatted_edges = evaluate_once(
            lon_texts=f"transform(lons, edge -> concat('{left}{left}', edge, ', '))",
            lat_texts=f"transform(lats, edge -> concat(edge, '{right}, '))",
        )
        entry_suffixes = "transform(lat_texts, (lat, j) -> concat(lat, zeroifnull(get(cts, int(i * n_j + j)))))"
        entries_per_lon = f"concat(lon, array_join({entry_suffixes}, concat('{right}, ', lon)), '{right}')"
        strips = (
            grids.strips(counts)
            .withColumns(
                {
                    f"{axis.name}s": axis.edges(
                        f"first_{axis.index}", f"n_{axis.index}"
                    )
                    for axis in grids.steps.axes
                }
            )
            .select("*", formatted_edges)
            .selectExpr(
                *["grid", "device", "first_i", "first_j", "n_i", "n_j"],
                "first_i + n_i = n_lon AND first_j + n_j = n_lat AS is_last",
                "zeroifnull(aggregate(array_remove(cts, 0), 0L, (total, ct) -> total + ct)) AS counted",
                f"array_join(transform(lon_texts, (lon, i) -> {entries_per_lon}), ', ') AS entries",
            )
            .withColumn("bytes", octet_length("entries"))
        )
        if (
            grids.shapes.measures["most_blocks"] * _LONGEST_ENTRY_BYTES
            > LONGEST_STRING_BYTES
        ):
            strips = _with_small_row_groups(
                Store.scratch(strips.sparkSession, "strips")
            ).replace(strips)
            sizes = strips.groupBy("grid", "device").agg(
                expr("sum(bytes + 2) AS bytes")
            )
            validate_string_length(sizes, col("bytes") + octet_length("device"))
        return cls(_with_small_row_groups(store).replace(strips), brackets)

    def blocks(self) -> DataFrame:
        """Parse the serialized entries into one row per block."""
        left, right = self.brackets
        entries = split(expr("substring(entries, 3)"), rf"\Q{right}, {left}{left}\E")
        exploded = self.strips.filter("n_i > 0").select(
            "*", posexplode(entries).alias("place", "entry")
        )
        return exploded.select(
            "device",
            *indexes_in_strip(),
            expr("double(substring_index(entry, ',', 1)) AS b_lon"),
            expr(
                f"double(substring_index(substring_index(entry, '{right}', 1), ' ', -1)) AS b_lat"
            ),
            expr(
                f"bigint(substring_index(substring_index(entry, ' ', -1), '{right}', 1)) AS ct"
            ),
        )

    def documents(self) -> DataFrame:
        """Return one row per grid: ``device``, full listing ``blocks``, block count ``n_blocks`` and total ``counted``.

        Listings are only concatenated if the ``blocks`` column is selected.
        """
        single_strip, multi_strip = self._whole_and_cut()
        prefix = when(_is_first_strip(), "[").otherwise(", ")
        suffix = when(col("is_last"), "]").otherwise("")
        fragment = concat(prefix, "entries", suffix).alias("blocks")
        num_blocks = expr("n_i * n_j")
        fragments = sort_array(
            collect_list(struct("first_i", "first_j", fragment))
        ).blocks
        concatenated = multi_strip.groupBy("grid", "device").agg(
            concat_ws("", fragments), F.sum(num_blocks), F.sum("counted")
        )
        return single_strip.select(
            "device", fragment, num_blocks.alias("n_blocks"), "counted"
        ).union(concatenated.drop("grid"))

    def replace(self, target: Store) -> DataFrame:
        """Overwrite ``target`` with the ``device`` and ``blocks`` columns of :meth:`documents`, and return its contents.

        JSON files are written strip by strip. All other formats need each document in a single row.
        """
        if target.format != "json":
            return target.replace(self.documents().select("device", "blocks"))
        device_json = to_json(struct("device"))
        prefix = when(
            _is_first_strip(),
            concat(F.left(device_json, F.length(device_json) - 1), lit(',"blocks":"[')),
        ).otherwise("")
        fragment = concat(prefix, "entries", when(col("is_last"), ']"}').otherwise(","))
        self._write_text(fragment, " ", "overwrite", target.options)
        return target.read(self.strips.sparkSession, "device string, blocks string")

    def write_lines(self, folder: Folder) -> None:
        """Append one ``('CODE', listing)`` line per grid to a folder, writing strip by strip."""
        prefix = when(
            _is_first_strip(), concat(lit("('"), "device", lit("', ["))
        ).otherwise(", ")
        entries = expr("if(is_last, concat(entries, ']'), left(entries, bytes - 1))")
        self._write_text(concat(prefix, entries), ")", "append", {"path": folder.path})

    def _write_text(
        self, fragment: Column, terminator: str, mode: str, options: Mapping[str, str]
    ) -> None:
        """Write one line per grid, made up of each strip's ``fragment`` followed by ``terminator``.

        Spark ends every row with a line separator. Multi-strip grids use ``terminator`` as that separator and
        prepend their newlines instead. The folder is marked as complete only after the last write.
        """
        single_strip, multi_strip = self._whole_and_cut()
        sorted_strips = multi_strip.repartition("grid").sortWithinPartitions(
            "grid", "first_i", "first_j"
        )
        is_first_in_file = (
            monotonically_increasing_id() % _ROW_NUMBERS_PER_PARTITION == 0
        )
        fragments = sorted_strips.select(
            concat(
                when(~is_first_in_file & _is_first_strip(), "\n").otherwise(""),
                fragment,
            )
        )
        writer = create_marker_writer(fragments, completes=False).options(**options)
        writer.options(lineSep=terminator, maxRecordsPerFile=0).save(
            format="text", mode=mode
        )
        lines = single_strip.select(concat(fragment, lit(terminator.strip())))
        create_marker_writer(lines).options(**options).option("lineSep", "\n").save(
            format="text", mode="append"
        )

    def _whole_and_cut(self) -> tuple[DataFrame, DataFrame]:
        """Split into single-strip and multi-strip grids. Most grids are a single strip and need no shuffle."""
        is_single_strip = _is_first_strip() & col("is_last")
        return self.strips.filter(is_single_strip), self.strips.filter(~is_single_strip)


def validate_listing_size(grids: Grids) -> Grids:
    """Fail fast, before generating any blocks, if a grid's listing is certain to exceed the JVM string limit."""
    if (
        grids.shapes.measures["most_blocks"] * _SHORTEST_ENTRY_BYTES
        > LONGEST_STRING_BYTES
    ):
        validate_string_length(
            grids.shapes.frame, expr("double(n_lon) * n_lat") * _SHORTEST_ENTRY_BYTES
        )
    return grids


def _with_small_row_groups(store: Store) -> Store:
    """Use small Parquet row groups: Spark reads thousands of rows at once, and full strips are large but compress well."""
    return replace(store, options={**_ROW_GROUPS, **store.options})


def _is_first_strip() -> Column:
    return expr("first_i = 0 AND first_j = 0")
