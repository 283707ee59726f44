"""Exact substring deduplication: remove all long repeated substrings using suffix arrays.

See Lee et al., "Deduplicating training data makes language models better" (2022). A suffix array
of the whole corpus would not fit in one task, so texts are split into overlapping pieces such that
identical substrings fall in pieces with the same core. See ``substring_pieces`` for details.

1. Count cores using only their hashes. A piece with a unique core contains no duplicates.
2. Fetch each distinct piece with a shared core once, along with its occurrence count.
3. Partition the pieces by core and find their repeated substrings with a suffix array.
4. Join the results back to every occurrence of each piece.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grantmill.llm.batches import chunks, hash_strings, map_texts, words
from grantmill.llm.corpus import DOC_KEY, text_or_empty, pack_rows, with_key, workspace
from grantmill.llm.substring_pieces import SYMBOL_BYTES, Pieces
from grantmill.operators.joins import skew_join
from grantmill.sources.staging import Scratch, stage

_PIECE_KEY = ["core", "content"]
_WORD_BYTES = 4


def find_repeated_spans(
    docs: DataFrame, min_bytes: int = 400, pieces_per_core: int = 500
) -> DataFrame:
    """Return the key and ``spans`` of each document that contains repeated substrings.

    Spans are the maximal ``[start, end)`` ranges of UTF-8 bytes covered by substrings of
    ``min_bytes`` that also occur at another position in any document, possibly overlapping. The
    first occurrence is included, and matches never cross document boundaries. Null and short texts
    have no spans, and long texts are not truncated. Duplicate rows count as repeats, other columns
    are ignored, and empty input returns no rows.

    To limit skew, a core with more than ``pieces_per_core`` distinct pieces is not sent to a single
    task. Its pieces are treated as texts and split recursively with longer cores, up to the full
    substring length. This does not affect results.
    """
    if min_bytes < 2 * SYMBOL_BYTES or pieces_per_core < 1:
        raise ValueError(
            f"min_bytes must reach {2 * SYMBOL_BYTES}, and pieces_per_core 1"
        )
    texts = with_key(
        docs, text_or_empty().cast("binary").alias("text"), F.lit(1).alias("copies")
    )
    with workspace(docs.sparkSession, "substrings") as scratch:
        splitter = Pieces(min_bytes, choices=min_bytes * 5 // 8)
        return stage(
            _merge_intervals(
                _find_covered_intervals(texts, splitter, pieces_per_core, scratch)
            ),
            "repeated-spans",
        )


def remove_repeated_strings(docs: DataFrame, **options) -> DataFrame:
    """Remove the spans found by ``find_repeated_spans`` from each row of ``docs``.

    Returns ``doc_id``, the original length ``n_bytes``, ``spans`` and the remaining bytes ``kept``.
    ``kept`` is binary because a span may end mid-character. Null texts are treated as empty.
    """

    def remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            deduped = []
            for text, spans in zip(
                chunk["text"].to_pylist(), chunk["spans"].to_pylist()
            ):
                offsets = [
                    0,
                    *(offset for span in spans for offset in span.values()),
                    len(text),
                ]
                deduped.append(
                    b"".join(text[a:b] for a, b in zip(offsets[::2], offsets[1::2]))
                )
            yield chunk.drop_columns("text").append_column(
                "text", pa.array(deduped, pa.binary())
            )

    texts = with_key(docs, "doc_id", text_or_empty().cast("binary").alias("text"))
    with_spans = skew_join(
        texts, find_repeated_spans(docs, **options), DOC_KEY, "left"
    ).select(
        "doc_id",
        F.length("text").cast("long").alias("n_bytes"),
        F.coalesce("spans", F.array()).alias("spans"),
        "text",
    )
    return with_spans.mapInArrow(remove_spans, with_spans.schema).withColumnRenamed(
        "text", "kept"
    )


def count_passage_words(
    docs: DataFrame, min_words: int = 51, pieces_per_core: int = 500
) -> DataFrame:
    """Add ``n_passage_words``, the number of words in repeated passages of at least ``min_words``.

    A byte threshold can miss long passages made of short words. This encodes each word as a
    four-byte hash and runs the same search as ``find_repeated_spans``, with the same edge-case
    handling. Words are delimited by ASCII whitespace. An existing ``n_passage_words`` column is
    replaced.
    """
    window_bytes = min_words * _WORD_BYTES
    if window_bytes < 2 * SYMBOL_BYTES:
        raise ValueError(f"min_words must reach {2 * SYMBOL_BYTES // _WORD_BYTES}")

    def hash_words(texts: pa.Array) -> dict:
        row, token_ids, vocabulary = words(texts)
        hashes = hash_strings(vocabulary).astype(f"u{_WORD_BYTES}")[token_ids]
        per_text = np.split(hashes, np.searchsorted(row, np.arange(1, len(texts))))
        return {
            "text": pa.array(
                [text_hashes.tobytes() for text_hashes in per_text], pa.binary()
            )
        }

    def add_span_words(acc: Column, span: Column) -> Column:
        return (
            acc
            + F.floor(span["end"] / _WORD_BYTES)
            - F.ceil(span["start"] / _WORD_BYTES)
        )

    texts = map_texts(
        with_key(docs, "text", F.lit(1).alias("copies")), hash_words, "text binary"
    )
    with workspace(docs.sparkSession, "passages") as scratch:
        splitter = Pieces(window_bytes, choices=window_bytes * 3 // 4)
        spans = _merge_intervals(
            _find_covered_intervals(texts, splitter, pieces_per_core, scratch)
        )
        word_count = F.aggregate("spans", F.lit(0).cast("long"), add_span_words)
        counts = stage(
            spans.select(*DOC_KEY, word_count.alias("count")), "passage-words"
        )
    updated_doc = (
        F.col("doc").withField("n_passage_words", F.zeroifnull("count")).alias("doc")
    )
    return (
        skew_join(pack_rows(docs), counts, DOC_KEY, "left")
        .select(updated_doc)
        .select("doc.*")
    )


def _find_covered_intervals(
    texts: DataFrame, splitter: Pieces, pieces_per_core: int, scratch: Scratch
) -> DataFrame:
    """Return intervals of ``texts`` whose union is exactly the bytes in repeated windows."""
    position_cols = ["start", "length", "anchor"]
    pieces = texts.mapInArrow(
        splitter.locate,
        _long_columns_ddl(
            *DOC_KEY, *_PIECE_KEY, "copies", "start", "end", "length", "anchor"
        ),
    )
    with Scratch(texts.sparkSession, "pieces") as pieces_scratch:
        pieces = pieces_scratch.stage(pieces, "all")
        shared_cores = (
            pieces.groupBy("core")
            .agg(F.sum("copies").alias("total"))
            .filter("total > 1")
        )
        candidates = scratch.stage(
            skew_join(pieces, shared_cores, "core", "left_semi"), "shared"
        )

    distinct = candidates.groupBy(*_PIECE_KEY).agg(
        F.sum("copies").alias("copies"),
        F.min(F.struct(*DOC_KEY, *position_cols)).alias("holder"),
    )
    distinct = scratch.stage(
        distinct.select(*_PIECE_KEY, "copies", "holder.*"), "distinct"
    )
    skew_flags = distinct.groupBy("core").agg(
        (F.count("*") > pieces_per_core).alias("crowded")
    )
    pieces_by_doc = (
        skew_join(distinct, skew_flags, "core")
        .groupBy(*DOC_KEY)
        .agg(
            F.collect_list(
                F.struct(*_PIECE_KEY, "copies", *position_cols, "crowded")
            ).alias("wanted")
        )
    )
    sources = (
        texts.join(pieces_by_doc, DOC_KEY)
        .dropDuplicates(DOC_KEY)
        .select("text", "wanted")
    )
    schema = f"{_long_columns_ddl(*_PIECE_KEY, 'copies', 'anchor')}, crowded boolean, text binary"
    piece_texts, has_skew = scratch.stage_measured(
        sources.mapInArrow(splitter.cut, schema), "fetched", F.bool_or("crowded")
    )

    by_core = (
        piece_texts.filter(~F.col("crowded"))
        .repartition("core")
        .sortWithinPartitions("core")
    )
    margins = by_core.mapInArrow(
        splitter.compare, _long_columns_ddl(*_PIECE_KEY, "lead", "trail")
    )
    if has_skew:
        finer_splitter = Pieces(splitter.window, choices=max(1, splitter.choices // 16))
        skewed_pieces = piece_texts.filter("crowded")
        margins = margins.union(
            _compare_skewed_pieces(
                skewed_pieces, finer_splitter, pieces_per_core, scratch
            )
        )
    start = F.col("start") + F.col("lead")
    end = F.col("end") - F.col("trail")
    return skew_join(candidates, margins, _PIECE_KEY).select(
        *DOC_KEY, start.alias("start"), end.alias("end")
    )


def _compare_skewed_pieces(
    skewed_pieces: DataFrame, splitter: Pieces, pieces_per_core: int, scratch: Scratch
) -> DataFrame:
    """Compute the same result as ``Pieces.compare`` by recursing on each piece as its own text."""
    texts = skewed_pieces.select(*_PIECE_KEY, "text", "copies").toDF(
        *DOC_KEY, "text", "copies"
    )
    bounds = _find_covered_intervals(texts, splitter, pieces_per_core, scratch).groupBy(
        *DOC_KEY
    )
    bounds = bounds.agg(F.min("start").alias("lead"), F.max("end").alias("end"))
    with_length = bounds.join(
        texts.select(*DOC_KEY, F.length("text").alias("length")), DOC_KEY
    )
    return with_length.select(*DOC_KEY, "lead", F.col("length") - F.col("end"))


def _merge_intervals(intervals: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping intervals within each document."""
    doc_window = Window.partitionBy(*DOC_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    runs = intervals.withColumn("after_gap", F.col("start") > prev_max_end)
    runs = runs.withColumn("run", F.count_if("after_gap").over(doc_window))
    span = F.struct(F.min("start").alias("start"), F.max("end").alias("end"))
    spans = runs.groupBy(*DOC_KEY, "run").agg(span.alias("span"))
    return spans.groupBy(*DOC_KEY).agg(
        F.sort_array(F.collect_list("span")).alias("spans")
    )


def _long_columns_ddl(*names: str) -> str:
    return ", ".join(f"{name} long" for name in names)
