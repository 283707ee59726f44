"""Split conversations that are too long for one row into bands of a fixed number of turns.

The first band is processed with the short conversations. Each continuation band starts with a
synthetic, zero-size turn holding a digest of all preceding turns. In the trie of continuation
bands, each node at depth 1 is therefore the root of a slice of the global trie.

A slice's descendant counts depend on the deeper slices. Each slice's local counts are therefore
assigned to its lowest ``conv_id`` and accumulated backwards along that conversation. Every band
then holds its share of the descendant counts, and rebuilding the slices gives full subtree totals.
This takes two passes regardless of the number of bands.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grantmill.llm.trie_forest import DIGEST_BYTES
from grantmill.operators.joins import skew_join
from grantmill.operators.ordering import with_global_index
from grantmill.sources.staging import Scratch


def short_digest(value: Column | str) -> Column:
    return F.unhex(F.sha2(value, 256)).substr(1, DIGEST_BYTES)


def aggregate_paths(steps: DataFrame, *keys: str) -> DataFrame:
    """Aggregate each key's steps into a ``path``, step ``sizes`` and the ``end`` branch key."""
    grouped = steps.groupBy(*keys).agg(
        F.sort_array(F.collect_list("step")).alias("steps")
    )
    path = F.unhex(
        F.array_join(F.transform("steps.digest", lambda digest: F.hex(digest)), "")
    )
    paths = grouped.select(
        *keys, path.alias("path"), F.col("steps.size").alias("sizes")
    )
    return paths.withColumns(
        {"n_convs": F.lit(1), "n_ends": F.lit(1), "end": short_digest("path")}
    )


def split_into_bands(steps: DataFrame, band_turns: int, scratch: Scratch) -> DataFrame:
    """Return one path per band, with its turn offset (``above``) and band id (``entry``).

    Band ids increase with ``conv_id``. Steps are indexed with a range sort, so no single task has
    to hold an entire conversation.
    """
    # The tiebreaker spreads duplicate rows across partitions; their order does not matter.
    steps = scratch.stage(
        steps.withColumn("copy", F.monotonically_increasing_id()), "steps"
    )
    indexed = with_global_index(
        steps, ["conv_id", "step", "copy"], "place", scratch.stage
    )
    starts = indexed.groupBy("conv_id").agg(F.min("place").alias("start"))
    band_offset = F.expr(f"(place - start) div {band_turns}") * band_turns
    banded = skew_join(indexed, starts, "conv_id")
    banded = banded.withColumns(
        {"above": band_offset, "entry": F.col("start") + band_offset}
    )

    prefix_window = Window.partitionBy("conv_id").orderBy("above")
    prefix_window = prefix_window.rowsBetween(Window.unboundedPreceding, -1)
    hashes = [
        F.bit_xor(F.xxhash64(F.lit(seed), "above", "end")).over(prefix_window)
        for seed in (0, 1)
    ]
    prefix_digest = F.unhex(F.format_string("%016x%016x", *hashes))
    is_continuation = F.col("above") > 0
    prefixed_columns = {
        "path": F.when(is_continuation, F.concat(prefix_digest, "path")).otherwise(
            F.col("path")
        ),
        "sizes": F.when(is_continuation, F.array_prepend("sizes", 0)).otherwise(
            F.col("sizes")
        ),
    }
    bands = aggregate_paths(banded, "conv_id", "above", "entry")
    return scratch.stage(bands.withColumns(prefixed_columns), "bands")


def get_continuation_bands(bands: DataFrame) -> DataFrame:
    """Return each band after the first as its own conversation, with ``entry`` as ``conv_id``."""
    return (
        bands.filter("above > 0")
        .drop("conv_id", "above")
        .withColumnRenamed("entry", "conv_id")
    )


def with_descendant_counts(bands: DataFrame, slices: DataFrame) -> DataFrame:
    """Add each band's share of descendant counts from ``slices``, the continuation band trie."""
    counts = F.struct("n_children", "n_leaves", "saved_bytes").alias("slice")
    slice_roots = slices.filter("depth = 1").select(
        F.col("conv_id").alias("entry"), counts
    )
    reverse_window = Window.partitionBy("conv_id").orderBy(F.desc("above"))
    descendant_window = reverse_window.rowsBetween(Window.unboundedPreceding, -1)
    n_children = F.lag("slice.n_children").over(reverse_window)
    # Each slice root is already counted as a leaf of its parent slice.
    extra_leaves = F.sum(F.col("slice.n_leaves") - 1).over(descendant_window)
    return bands.join(slice_roots, "entry", "left").select(
        *bands.drop("n_ends", "end").columns,
        (F.row_number().over(reverse_window) == 1).cast("int").alias("n_ends"),
        F.first(short_digest("path")).over(reverse_window).alias("end"),
        n_children.alias("n_children"),
        (extra_leaves + n_children.isNotNull().cast("int")).alias("n_leaves"),
        F.sum("slice.saved_bytes").over(descendant_window).alias("saved_below"),
    )


def to_global_nodes(slices: DataFrame, bands: DataFrame) -> DataFrame:
    """Return the nodes below the slice roots with their global conversation ids and depths."""
    nodes = slices.filter("depth > 1")
    nodes = nodes.withColumnsRenamed({"conv_id": "entry", "parent_conv_id": "parent"})
    parents = bands.select("entry", "conv_id").toDF("parent", "in_slice")
    nodes = skew_join(
        skew_join(nodes, _find_band_origins(bands), "entry"), parents, "parent"
    )
    parent_id = F.when(F.col("depth") == 2, F.col("origin")).otherwise(
        F.col("in_slice")
    )
    global_columns = {
        "depth": F.col("above") + F.col("depth") - 1,
        "parent_conv_id": parent_id,
    }
    return nodes.withColumns(global_columns).select(*slices.columns)


def _find_band_origins(bands: DataFrame) -> DataFrame:
    """Find the lowest ``conv_id`` at each band's start node, including those that end there."""
    band_ends = bands.select(
        "entry", "conv_id", "above", short_digest("path").alias("bottom")
    )
    min_conv_ids = band_ends.groupBy("bottom").agg(F.min("conv_id").alias("lowest"))
    origin = (
        F.lag("lowest")
        .over(Window.partitionBy("conv_id").orderBy("above"))
        .alias("origin")
    )
    return skew_join(band_ends, min_conv_ids, "bottom").select(
        "entry", "conv_id", "above", origin
    )
