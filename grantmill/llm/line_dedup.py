"""Deduplicate runs of lines across a corpus, keeping the first occurrence.

Each document is encoded as a sequence of line IDs. A unique line cannot be part of a repeated run,
so it only splits the sequence in two. A suffix array over the sequences finds, for each line, the
longest run starting there that also occurs earlier.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from grantmill.llm.batches import chunks
from grantmill.llm.corpus import (
    FIRST_WORDS_PATTERN,
    DOC_KEY,
    pack_rows,
    with_key,
    workspace,
)
from grantmill.llm.prefix_doubling import (
    find_earlier_matches,
    build_lcp_array,
    build_suffix_array,
)
from grantmill.operators.joins import skew_join
from grantmill.sources.staging import Scratch, stage

_LINE_SCHEMA = """id_order long, text_hash long, digest binary, place long, number long, start long,
    end long"""


def find_repeated_runs(
    docs: DataFrame, min_chars: int = 1, min_lines: int = 1, block_rows: int = 4096
) -> DataFrame:
    """Return the document key and ``first`` and ``last`` line of each maximal repeated run.

    Lines are split on ``\\n``, numbered from 0 and must match exactly. Blank lines are skipped. A run
    is repeated if it also starts in a document with a lower ``doc_id`` (nulls last) or earlier in
    the same document. Runs need at least ``min_lines`` lines and ``min_chars`` characters; by
    default, every repeated line qualifies. Null and blank texts have no runs, and there is no limit
    on lines per text. Duplicate rows count as one document, other columns are ignored, and empty
    input returns no rows. ``block_rows`` bounds per-task memory without affecting the result.
    """
    if block_rows < 2:
        raise ValueError("block_rows must be at least 2")

    def meets_min_length(first_line: Column, last_line: Column) -> Column:
        line_count = last_line["place"] - first_line["place"] + 1
        return (line_count >= min_lines) & (
            last_line["end"] - first_line["start"] >= min_chars
        )

    with workspace(docs.sparkSession, "lines") as scratch:
        sequences = _build_candidate_sequences(docs, scratch)
        sequences = sequences.filter(
            meets_min_length(F.get("lines", 0), F.element_at("lines", -1))
        )
        numbered = sequences.orderBy(*DOC_KEY, "stretch").withColumns(
            {
                "sequence": F.monotonically_increasing_id(),
                "symbols": F.col("lines.line_id"),
            }
        )
        size_metrics = F.array(
            *(F.zeroifnull(agg_fn(F.size("symbols"))) for agg_fn in (F.sum, F.max))
        )
        sequences, (total_lines, max_length) = scratch.stage_measured(
            numbered, "sequences", size_metrics
        )

        lcps = build_lcp_array(
            build_suffix_array(sequences, max_length, scratch), sequences, scratch
        )
        matches = find_earlier_matches(lcps, total_lines, block_rows, scratch)
        end = (F.col("offset") + F.col("matched")).alias("end")
        maximal_matches = matches.groupBy("sequence", end).agg(
            F.min("offset").alias("offset")
        )
        first_line = F.get("lines", F.col("offset").cast("int"))
        last_line = F.get("lines", F.col("end").cast("int") - 1)
        runs = maximal_matches.join(sequences, "sequence").filter(
            meets_min_length(first_line, last_line)
        )
        runs = runs.select(
            *DOC_KEY,
            first_line["number"].alias("first"),
            last_line["number"].alias("last")
        )
        return stage(runs, "repeated-runs")


def delete_repeated_lines(docs: DataFrame, **options) -> DataFrame:
    """Return each row as a ``doc`` struct, its repeated ``runs``, and the ``text`` without them.

    Runs come from ``find_repeated_runs``, and blank lines inside a run are removed with it. Texts
    without runs, including nulls, are unchanged.
    """
    run = F.struct(*(F.col(name).cast("int").alias(name) for name in ("first", "last")))
    runs = find_repeated_runs(docs, **options).groupBy(*DOC_KEY)
    runs = runs.agg(F.sort_array(F.collect_list(run)).alias("runs"))
    docs_with_runs = skew_join(pack_rows(docs), runs, DOC_KEY, "left")
    docs_with_runs = docs_with_runs.withColumn(
        "lines", F.when(F.isnotnull("runs"), F.split("doc.text", "\n"))
    )
    # Runs may overlap, but one that starts later also ends later.
    retained_slices = F.zip_with(
        F.array_prepend("runs.last", -1),
        F.array_append("runs.first", F.size("lines")),
        lambda prev_end, next_start: F.slice(
            "lines", prev_end + 2, F.greatest(next_start - prev_end - 1, F.lit(0))
        ),
    )
    text = F.coalesce(F.array_join(F.flatten(retained_slices), "\n"), "doc.text")
    return docs_with_runs.select(
        "doc", F.coalesce("runs", F.array()).alias("runs"), text.alias("text")
    )


def dedup_lines(docs: DataFrame, min_words: int = 1, **options) -> DataFrame:
    """Return ``docs`` with the runs from ``find_repeated_runs`` removed.

    A document is dropped if deduplication removes all its words or takes it below ``min_words``.
    """

    def should_keep(text: Column) -> Column:
        def falls_below(word_count: int) -> Column:
            return ~text.rlike(FIRST_WORDS_PATTERN % word_count) & F.col(
                "doc.text"
            ).rlike(FIRST_WORDS_PATTERN % word_count)

        return (F.size("runs") == 0) | ~(falls_below(1) | falls_below(min_words))

    # Filter inside a generator to prevent predicate pushdown, which would rebuild the text twice.
    text = F.explode(F.filter(F.array("text"), should_keep)).alias("text")
    deduped = delete_repeated_lines(docs, **options).select("doc", text)
    return deduped.select(
        F.col("doc").withField("text", F.col("text")).alias("doc")
    ).select("doc.*")


def _build_candidate_sequences(docs: DataFrame, scratch: Scratch) -> DataFrame:
    """Split documents at lines unique in the corpus and return the ``lines`` of each ``stretch``."""
    lines = scratch.stage(
        with_key(docs, "text").mapInArrow(_split_lines, _LINE_SCHEMA), "lines"
    )
    repeated_digests = lines.groupBy("digest").count().filter(F.col("count") > 1)
    line_ids = repeated_digests.select(
        "digest", F.monotonically_increasing_id().alias("line_id")
    )
    repeated_lines = skew_join(lines, scratch.stage(line_ids, "line-ids"), "digest")
    segment_id = F.col("place") - F.dense_rank().over(
        Window.partitionBy(*DOC_KEY).orderBy("place")
    )
    line = F.struct("place", "number", "start", "end", "line_id")
    segments = repeated_lines.withColumn("stretch", segment_id).groupBy(
        *DOC_KEY, "stretch"
    )
    sorted_lines = F.sort_array(F.collect_set(line)).alias("lines")
    return scratch.stage(segments.agg(sorted_lines), "stretches")


def _split_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split documents into one row per non-blank line.

    ``number`` is the line's index in its document, and ``place`` is its index among non-blank lines.
    ``start`` and ``end`` are character offsets that count only the contents of non-blank lines.
    """
    for chunk in chunks(batches):
        line_lists = pc.split_pattern(chunk["text"].fill_null(""), "\n")
        lines, doc_idx = (
            line_lists.flatten(),
            pc.list_parent_indices(line_lists).to_numpy(),
        )
        line_numbers = np.arange(len(doc_idx)) - np.searchsorted(doc_idx, doc_idx)
        lengths = pc.utf8_length(lines).to_numpy().astype(np.int64)
        is_non_blank = (lengths > 0) & ~pc.ascii_is_space(lines).to_numpy(
            zero_copy_only=False
        )
        doc_idx, lengths = doc_idx[is_non_blank], lengths[is_non_blank]
        first_line_idx = np.searchsorted(doc_idx, doc_idx)
        offsets = np.cumsum(lengths) - lengths
        line_bytes = (
            lines.filter(is_non_blank)
            .cast(pa.large_binary())
            .to_numpy(zero_copy_only=False)
        )
        yield pa.record_batch(
            {
                **{name: chunk[name].take(doc_idx) for name in DOC_KEY},
                "digest": pa.array(map(xxh3_128_digest, line_bytes), pa.binary()),
                "place": np.arange(len(doc_idx)) - first_line_idx,
                "number": line_numbers[is_non_blank],
                "start": offsets - offsets[first_line_idx],
                "end": offsets - offsets[first_line_idx] + lengths,
            }
        )
