"""Parse records from tab-separated files in parallel, using the splits of Spark's text source.

A quoted value may contain line breaks, so a task that starts mid-file cannot tell whether its
first line begins a record. Spark's CSV source therefore reads each such file in a single task.
This module reads every split independently:

1. A line either determines the quote state at its end (``settles``), or propagates its incoming
   state, possibly toggling it (``flips``). The same then holds for a whole split.
2. A prefix scan over one row per split gives the initial state of each split, and so of each line.
3. Multiline records are reassembled, including across split boundaries.

Nearly all lines are unambiguous (``evident``): valid records on their own. They skip these steps
and reach the caller without a shuffle; numbering them takes one join. If one turns out to be inside
a quoted value, its file is reparsed, and only the line segments (``stretch``) around such values
lose this fast path. Files whose only ambiguous line is the header need no quote tracking at all,
and their lines are not validated a second time when they are read.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from grantmill.functions.fields import (
    count_occurrences,
    get_record_error,
    strip_carriage_return,
)
from grantmill.operators.joins import skew_join
from grantmill.operators.rows import create_empty_df
from grantmill.sources.blocks import MAX_RECORD_BYTES
from grantmill.sources.files import escape_glob
from grantmill.sources.staging import Scratch, stage, stage_measured

MALFORMED = (
    StructType().add("file", "string").add("line", "long").add("fault", "string")
)

_SPLIT = ["file", "split"]
_STRETCH = [*_SPLIT, "stretch"]
_RECORD = ["file", "record"]

# Lines per segment. Unambiguous lines are numbered from a lookup table with one row per segment.
_STRETCH_LINES = 256


class Records(NamedTuple):
    """Valid and malformed records, excluding headers and blank lines.

    ``sound`` has the valid records: ``file``, ``text`` and optionally ``record`` (1-based per file).
    ``malformed`` has ``file``, the ``line`` on which the record starts, and the error in ``fault``.
    """

    sound: DataFrame
    malformed: DataFrame


def find_records(
    spark: SparkSession,
    uris: Sequence[str],
    header: Sequence[str],
    numbered: bool = False,
    max_record_bytes: int = MAX_RECORD_BYTES,
) -> Records:
    """Parse records from files that share ``header``. The result is independent of the splits.

    Multiline records larger than ``max_record_bytes`` are reported as malformed, not assembled.
    """
    lines = spark.read.text([escape_glob(uri) for uri in uris], lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.col("value").alias("text"),
        _is_unambiguous_record(F.col("value"), header).alias("evident"),
        F.lit(0).alias("stretch"),
    )
    if numbered:
        lines = _stage_line_segments(lines)

    def parse_lines(
        input_lines: DataFrame, ambiguous: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        assigned, parsed = _traced(ambiguous, len(header), max_record_bytes)
        unambiguous = input_lines.filter("evident").withColumn(
            "text", strip_carriage_return("text")
        )
        return (
            _number_unambiguous_records(unambiguous, assigned)
            if numbered
            else unambiguous.select("file", "text")
        ), parsed

    with Scratch(spark, "lines") as scratch:
        ambiguous, only_headers_ambiguous = scratch.stage_measured(
            _with_quote_transition(_select_ambiguous_lines(lines)),
            "lines",
            _only_headers_are_ambiguous(len(uris), len(header)),
        )
        if only_headers_ambiguous and not numbered:
            texts = lines.select("file", strip_carriage_return("text").alias("text"))
            return Records(
                texts.filter(_is_data_line(F.col("text"), header)),
                create_empty_df(spark, MALFORMED),
            )

        unambiguous, records = parse_lines(lines, ambiguous)
        if (
            files_to_reparse := records.filter("has_gap")
            .select("file")
            .distinct()
            .collect()
        ):
            needs_reparse = F.col("file").isin([row.file for row in files_to_reparse])
            retry_lines = lines.filter(needs_reparse)
            retry_lines = _mark_quoted_segments_ambiguous(
                retry_lines if numbered else _stage_line_segments(retry_lines)
            )
            reparsed = parse_lines(
                retry_lines,
                scratch.stage(
                    _with_quote_transition(_select_ambiguous_lines(retry_lines)),
                    "lines",
                ),
            )
            unambiguous, records = (
                original_df.filter(~needs_reparse).unionByName(reparsed_df)
                for original_df, reparsed_df in zip((unambiguous, records), reparsed)
            )

    valid_parsed = records.filter(F.isnull("fault") & (F.col("record") > 0)).select(
        *unambiguous.columns
    )
    malformed = records.filter(F.isnotnull("fault")).withColumn(
        "file", decoded_file_path()
    )
    return Records(
        unambiguous.union(valid_parsed), malformed.select("file", "line", "fault")
    )


def decoded_file_path() -> Column:
    """Decode the URL-encoded path that Spark reports in ``file`` to its file system form."""
    return F.url_decode(F.replace("file", F.lit("+"), F.lit("%2B")))


def _with_line_index(lines: DataFrame) -> DataFrame:
    """Add a line index, ``place``, that is consecutive within each ``split``, unless it exists.

    Split sizes depend on the cores available at the time, so the index is valid for one query only.
    """
    if "place" in lines.columns:
        return lines
    return lines.withColumn("place", F.monotonically_increasing_id())


def _stage_line_segments(lines: DataFrame) -> DataFrame:
    """Stage the lines in shared storage to keep ``place`` and ``stretch`` stable across queries."""
    segment_id = F.expr(f"place div {_STRETCH_LINES}")
    return stage(_with_line_index(lines).withColumn("stretch", segment_id), "lines")


def _is_unambiguous_record(line: Column, header: Sequence[str]) -> Column:
    """Check that a line starting outside quotes is a valid record and cannot be the header."""
    text = strip_carriage_return(line)
    return _is_data_line(text, header) & get_record_error(text, len(header)).isNull()


def _is_data_line(text: Column, header: Sequence[str]) -> Column:
    """Check that a line is neither blank nor the header, ignoring quoting."""
    prefix = header[0].partition('"')[0]
    matches_prefix = text.startswith(prefix) | text.startswith(f'"{prefix}')
    matches_header = F.replace(text, F.lit('"')) == "\t".join(header).replace('"', "")
    return (text != "") & ~(matches_prefix & matches_header)


def _only_headers_are_ambiguous(files: int, fields: int) -> Column:
    """Check that the non-blank ambiguous lines are exactly one valid header per file."""
    text = strip_carriage_return("text")
    is_malformed = (text != "") & get_record_error(text, fields).isNotNull()
    return (F.count_if(text != "") == files) & (F.count_if(is_malformed) == 0)


def _select_ambiguous_lines(lines: DataFrame) -> DataFrame:
    """Select ambiguous lines, plus each segment's first and last unambiguous line (null text)."""
    is_ambiguous = ~F.col("evident")
    masked = _with_line_index(lines).withColumn(
        "text", F.when(is_ambiguous, F.col("text"))
    )
    groups = masked.groupBy(*_STRETCH, "text", F.when(is_ambiguous, F.col("place")))
    bounds = groups.agg(
        F.array_distinct(F.array(F.min("place"), F.max("place"))).alias("places")
    )
    return bounds.select(*_STRETCH, F.explode("places").alias("place"), "text")


def _mark_quoted_segments_ambiguous(lines: DataFrame) -> DataFrame:
    """Clear ``evident`` for every segment in which a line with that flag is inside a quoted value."""
    transitions = _select_ambiguous_lines(lines).join(
        _find_first_closing_lines(lines), [*_STRETCH, "place"], "full"
    )
    transitions = _with_quote_transition(transitions).withColumn(
        "settles", F.coalesce("closes", "settles")
    )
    step = F.col("place") - F.lag("place").over(
        Window.partitionBy(*_SPLIT).orderBy("place")
    )
    is_gap = F.col("starts_inside") & (F.isnull("text") | (step > 1))
    with Scratch(lines.sparkSession, "lines") as scratch:
        gaps = (
            _assign_lines_to_records(scratch.stage(transitions, "lines"))
            .withColumn("gap", is_gap)
            .filter("gap")
        )
        gaps = stage(gaps.select(*_STRETCH, "gap").distinct(), "gaps")
    marked = lines.join(gaps, _STRETCH, "left")
    return marked.withColumn("evident", F.col("evident") & F.isnull("gap")).drop("gap")


def _find_first_closing_lines(lines: DataFrame) -> DataFrame:
    """Find the first line that closes any open quote, per run of unambiguous lines in a segment.

    Unambiguous lines never open a quote, so this line alone determines the run's state transition.
    """
    line_index = F.col("place")
    is_unambiguous = F.col("evident")
    segments = _with_quote_transition(lines).groupBy(*_STRETCH)
    segments = segments.agg(
        F.array_prepend(F.collect_list(F.when(~is_unambiguous, line_index)), -1).alias(
            "breaks"
        ),
        F.collect_list(F.when(is_unambiguous & F.col("settles"), line_index)).alias(
            "settling"
        ),
    )
    first_closing = F.transform(
        "breaks", lambda start: F.array_min(F.filter("settling", lambda i: i > start))
    )
    closing_index = F.explode(F.array_distinct(F.array_compact(first_closing)))
    return segments.select(
        *_STRETCH, closing_index.alias("place"), F.lit(True).alias("closes")
    )


def _traced(
    lines: DataFrame, fields: int, max_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Assign the staged ambiguous ``lines`` to records, and return both the lines and the records.

    Each ``record`` has its first ``line``, its ``text`` and ``fault``, and ``has_gap``, which is
    true if one of its lines was misclassified as unambiguous.
    """
    is_multiline = F.col("starts_inside") | F.col("ends_inside")
    assigned, has_multiline = stage_measured(
        _assign_lines_to_records(lines), "lines", F.bool_or(is_multiline)
    )

    text = strip_carriage_return("text")
    records = assigned.filter(~is_multiline & (text != "")).select(
        *_RECORD,
        "line",
        text.alias("text"),
        get_record_error(text, fields).alias("fault"),
        F.lit(False).alias("has_gap"),
    )
    if has_multiline:
        multiline_records = stage(
            _assemble_multiline_records(
                assigned.filter(is_multiline), fields, max_bytes
            ),
            "records",
        )
        records = records.unionByName(multiline_records)
    return assigned, records


def _with_quote_transition(lines: DataFrame) -> DataFrame:
    """Add each line's quote state transition (``settles``, ``flips``) and a ``blank`` flag.

    Doubled quotes have no effect. An unescaped quote at the start of a value toggles the state. Any
    other closes a value or is literal text, as in ``3.5" disks``, so it resets the state to unquoted.
    """
    without_escapes = F.replace(
        F.concat(F.lit("\t"), F.coalesce("text", F.lit(""))), F.lit('""')
    )
    # Lines never contain a line feed, so it is a safe sentinel for quotes that toggle the state.
    marked = lines.withColumn(
        "marks", F.replace(without_escapes, F.lit('\t"'), F.lit("\n"))
    )
    transition_cols = {
        "settles": F.col("marks").contains('"'),
        "flips": count_occurrences(F.substring_index("marks", '"', -1), "\n") % 2 == 1,
        "blank": strip_carriage_return("text").eqNullSafe(""),
    }
    return marked.withColumns(transition_cols).drop("marks")


def _with_prior_quote_state(rows: DataFrame, order: WindowSpec) -> DataFrame:
    """Flag whether a prior row reset the state (``settled``) and if it toggled since (``flipped``)."""
    preceding = order.rowsBetween(Window.unboundedPreceding, -1)
    counted = rows.withColumn("count", F.count_if("flips").over(preceding))
    count_at_reset = F.max(F.when(F.col("settles"), F.col("count"))).over(preceding)
    flipped = (F.col("count") - F.zeroifnull(count_at_reset)) % 2 == 1
    return counted.withColumns(
        {"settled": count_at_reset.isNotNull(), "flipped": flipped}
    )


def _starts_inside_quotes(split_starts_inside: Column) -> Column:
    return F.col("flipped") != (split_starts_inside & ~F.col("settled"))


def _ends_inside_quotes(starts_inside: Column) -> Column:
    return F.col("flips") != (starts_inside & ~F.col("settles"))


def _is_skipped(split_starts_inside: Column) -> Column:
    return F.col("blank") | _starts_inside_quotes(split_starts_inside)


def _assign_lines_to_records(lines: DataFrame) -> DataFrame:
    """Compute each line's number, its ``record`` number, and its start and end quote states.

    A line is ``skipped`` if it does not begin a record. Unambiguous lines are never skipped, so
    omitting them from the input does not affect the numbering.
    """
    split_window = Window.partitionBy(*_SPLIT).orderBy("place")
    lines = _with_prior_quote_state(lines, split_window)
    starts_inside = _starts_inside_quotes(F.col("open"))
    skipped = _is_skipped(F.col("open"))
    line_number = F.col("place") + F.col("line_shift")
    record_number = (
        line_number
        - 1
        - F.col("skipped_before")
        - F.count_if(skipped).over(split_window)
    )
    return lines.join(_compute_split_start_states(lines), _SPLIT).select(
        *_STRETCH,
        "place",
        "text",
        line_number.alias("line"),
        record_number.alias("record"),
        skipped.alias("skipped"),
        starts_inside.alias("starts_inside"),
        _ends_inside_quotes(starts_inside).alias("ends_inside"),
    )


def _compute_split_start_states(lines: DataFrame) -> DataFrame:
    """Compute each split's initial quote state, line offset and count of earlier skipped lines."""
    splits = lines.groupBy(*_SPLIT).agg(
        F.bool_or("settles").alias("settles"),
        F.max_by(_ends_inside_quotes(F.col("flipped")), "place").alias("flips"),
        F.count_if(_is_skipped(F.lit(True))).alias("skipped_if_open"),
        F.count_if(_is_skipped(F.lit(False))).alias("skipped_if_closed"),
        F.min("place").alias("first"),
        (F.max("place") - F.min("place") + 1).alias("lines"),
    )
    file_window = Window.partitionBy("file").orderBy("split")
    is_open = F.col("flipped")
    skipped = F.when(is_open, F.col("skipped_if_open")).otherwise(
        F.col("skipped_if_closed")
    )
    return _with_prior_quote_state(splits, file_window).select(
        *_SPLIT,
        is_open.alias("open"),
        (F.sum(skipped).over(file_window) - skipped).alias("skipped_before"),
        (F.sum("lines").over(file_window) - F.col("lines") - F.col("first") + 1).alias(
            "line_shift"
        ),
    )


def _assemble_multiline_records(
    fragments: DataFrame, fields: int, max_bytes: int
) -> DataFrame:
    """Assemble multiline records, checking size first because an unclosed quote can span a file."""
    error = F.when(F.bool_and("ends_inside"), "a quote is never closed").when(
        F.sum(F.octet_length("text") + 1) > max_bytes, f"longer than {max_bytes} bytes"
    )
    summaries = fragments.groupBy(*_RECORD).agg(
        F.min("line").alias("line"),
        error.alias("fault"),
        (F.bool_and("starts_inside") | F.bool_or(F.isnull("text"))).alias("has_gap"),
    )
    complete_keys = summaries.filter(F.isnull("fault") & ~F.col("has_gap")).select(
        *_RECORD
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("line", "text")))["text"]
    texts = skew_join(fragments, complete_keys, _RECORD).groupBy(*_RECORD)
    texts = texts.agg(F.array_join(sorted_lines, "\n").alias("text"))
    records = summaries.join(
        texts.withColumn("text", strip_carriage_return("text")), _RECORD, "left"
    )
    return records.withColumn(
        "fault", F.coalesce("fault", get_record_error(F.col("text"), fields))
    )


def _number_unambiguous_records(
    unambiguous: DataFrame, assigned: DataFrame
) -> DataFrame:
    """Number unambiguous records by their offset from the segment start, excluding skipped lines."""
    line_index = F.col("place")
    skipped = F.col("skipped")
    segments = assigned.groupBy(*_STRETCH).agg(
        F.min_by(F.col("record") + skipped.cast("int") - line_index, line_index).alias(
            "shift"
        ),
        F.collect_list(F.when(skipped, line_index)).alias("skips"),
    )
    record_number = (
        line_index
        + F.col("shift")
        - F.size(F.filter("skips", lambda skip: skip < line_index))
    )
    numbered = unambiguous.join(segments, _STRETCH)
    return numbered.select("file", record_number.alias("record"), "text")
