"""Build a distributed suffix array over many sequences and use it to find repeated substrings.

Each sequence has a numeric ID, ``sequence``, which also defines its order, and non-negative
``symbols``. A suffix is identified by ``sequence`` and ``offset``. See Manber and Myers, "Suffix
arrays" (1993), and Kärkkäinen, Manzini and Puglisi, "Permuted longest-common-prefix array" (2009).
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grantmill.operators.joins import skew_join
from grantmill.operators.ordering import with_global_index
from grantmill.operators.rows import union_all
from grantmill.sources.staging import Scratch

_ENTRY_COLUMNS = ["rank", "lcp", "sequence", "offset", "matched"]


def build_suffix_array(
    sequences: DataFrame, max_length: int, scratch: Scratch
) -> DataFrame:
    """Return each suffix with its ``rank``, preceding symbol (``before``) and prefix ``names``.

    ``names`` holds order-preserving IDs for the prefixes of length 1, 2, 4, ... Each doubling step
    deduplicates pairs of adjacent names before assigning new ones, so a frequent pair is sorted
    only once. A sequence is finished once the prefix length reaches its full length, which takes
    at most log2(``max_length``) steps.
    """
    active = sequences.select(
        "sequence", "symbols", F.posexplode("symbols").alias("offset", "name")
    ).select(
        "sequence",
        "offset",
        F.size("symbols").alias("length"),
        F.get("symbols", F.col("offset") - 1).alias("before"),
        F.array("name").alias("names"),
    )
    finished, prefix_len = [], 1
    while prefix_len < max_length:
        finished.append(active.filter(F.col("length") <= prefix_len))
        name = F.element_at("names", -1)
        next_name = F.lead(name, prefix_len, -1).over(
            Window.partitionBy("sequence").orderBy("offset")
        )
        pairs = active.filter(F.col("length") > prefix_len).withColumns(
            {"a": name, "b": next_name}
        )
        # Distinct pairs sort deterministically, so a retried task assigns the same names.
        pair_names = pairs.select("a", "b").distinct().orderBy("a", "b")
        pair_names = pair_names.withColumn("name", F.monotonically_increasing_id())
        doubled = skew_join(pairs, pair_names, ["a", "b"])
        doubled = doubled.withColumn("names", F.array_append("names", F.col("name")))
        active = scratch.stage(doubled.select(*active.columns), "names")
        prefix_len = 2 * prefix_len
    suffixes = union_all([*finished, active]).drop("length")
    return with_global_index(suffixes, ["names", "sequence"], "rank", scratch.stage)


def build_lcp_array(
    suffixes: DataFrame, sequences: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return each suffix's ``rank`` and common prefix length (``lcp``) with its predecessor.

    If the same symbol precedes both suffixes, the LCP is one less than at the previous offset.
    Otherwise the prefix names bound it within a factor of two, and comparing a slice of each
    sequence gives the exact length.
    """
    predecessors = suffixes.select(
        (F.col("rank") + 1).alias("rank"),
        F.struct("sequence", "offset", "before", "names").alias("lower"),
    )
    is_reducible = F.coalesce(F.col("before") == F.col("lower.before"), F.lit(False))
    equal_names = F.when(
        ~is_reducible, F.zeroifnull(_common_prefix_length("names", "lower.names"))
    )
    neighbours = suffixes.join(predecessors, "rank", "left").select(
        "rank",
        "sequence",
        "offset",
        F.col("lower.sequence").alias("lower_sequence"),
        F.col("lower.offset").alias("lower_offset"),
        equal_names.alias("equal_names"),
    )
    neighbours = scratch.stage(neighbours, "neighbours")

    needs_slice = F.zeroifnull("equal_names") > 1
    sliced = neighbours.filter(needs_slice)
    for side in ("lower_", ""):
        symbols = sequences.select(
            F.col("sequence").alias(f"{side}sequence"), "symbols"
        )
        prefix = F.slice(
            "symbols", F.col(f"{side}offset") + 1, F.expr("shiftleft(1, equal_names)")
        )
        sliced = skew_join(sliced, symbols, f"{side}sequence").withColumn(
            f"{side}start", prefix
        )
        sliced = sliced.drop("symbols")
    suffix_cols = ["rank", "sequence", "offset"]
    unsliced = neighbours.filter(~needs_slice).select(
        *suffix_cols, F.col("equal_names").alias("lcp")
    )
    lcps = unsliced.union(
        sliced.select(*suffix_cols, _common_prefix_length("start", "lower_start"))
    )
    match_end = F.last(F.col("offset") + F.col("lcp"), ignorenulls=True)
    sequence_window = Window.partitionBy("sequence").orderBy("offset")
    return lcps.withColumn("lcp", match_end.over(sequence_window) - F.col("offset"))


def find_earlier_matches(
    lcps: DataFrame, n_suffixes: int, block_rows: int, scratch: Scratch
) -> DataFrame:
    """Return each suffix that shares a prefix with an earlier one, and the ``matched`` length.

    That length is the depth of the deepest LCP interval in which the suffix is not the earliest.
    Tasks close the intervals within blocks of ``block_rows`` ranks. Entries left open at block
    boundaries, at most two per depth, carry over to progressively wider blocks, so no task has to
    hold an entire interval in memory.
    """
    # A trailing sentinel entry closes all remaining intervals.
    sentinel = lcps.sparkSession.range(
        n_suffixes, n_suffixes + 1, numPartitions=1
    ).toDF("rank")
    entries = lcps.unionByName(
        sentinel.withColumn("matched", F.lit(0)), allowMissingColumns=True
    )
    entries = entries.select(
        *(F.zeroifnull(name).cast("long").alias(name) for name in _ENTRY_COLUMNS)
    )
    matches, width = [], block_rows
    while True:
        blocks = entries.withColumn("block", F.expr(f"rank div {width}")).groupBy(
            "block"
        )
        merged = scratch.stage(
            blocks.applyInArrow(_close_intervals, entries.schema), "intervals"
        )
        matches.append(
            merged.filter(F.col("matched") > 0).select("sequence", "offset", "matched")
        )
        if width > n_suffixes:
            return union_all(matches)
        entries = merged.filter(F.col("matched") == 0)
        width = width * min(block_rows, 256)


def _close_intervals(block: pa.Table) -> pa.Table:
    """Merge adjacent entries at local LCP maxima, keeping the earlier suffix open."""
    block = block.sort_by("rank")
    matches, open_entries = [], []
    for rank, lcp, *suffix in zip(
        *(block[name].to_numpy().tolist() for name in _ENTRY_COLUMNS[:4])
    ):
        while len(open_entries) > 1 and open_entries[-1][1] >= max(
            lcp, open_entries[-2][1]
        ):
            _, depth, right = open_entries.pop()
            left_rank, left_lcp, left = open_entries.pop()
            open_entries.append((left_rank, left_lcp, min(left, right)))
            if depth:
                matches.append((rank, depth, *max(left, right), depth))
        open_entries.append((rank, lcp, suffix))
    rows = matches + [(rank, lcp, *suffix, 0) for rank, lcp, suffix in open_entries]
    return pa.table(list(zip(*rows)), names=_ENTRY_COLUMNS)


def _common_prefix_length(left_col: str, right_col: str) -> Column:
    is_equal = F.zip_with(left_col, right_col, lambda a, b: a.eqNullSafe(b))
    return (F.array_position(F.array_append(is_equal, False), False) - 1).cast("int")
