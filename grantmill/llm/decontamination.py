"""Detect benchmark items in documents, including reformatted or lightly edited copies.

1. All but the most common shingles of each item are indexed as its anchors. A passage that matches
   the item must contain a known minimum weight of anchors.
2. Document shingles are looked up in the index, and the hits are summed per region: a range of
   passage start positions as long as the item's shingle count. Only those sums are shuffled.
3. The words of the regions with enough weight are fetched. A window of the item's length slides
   over each region, and running sums give the exact similarity at every start position.

The result is the same as comparing every passage with every item. The cost of a region is
proportional to its item's length, and identical regions in different documents are compared once.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grantmill.llm.corpus import (
    DOC_KEY,
    drop_documents,
    text_or_empty,
    with_key,
    workspace,
)
from grantmill.operators.joins import skew_join
from grantmill.operators.rows import union_all
from grantmill.sources.staging import Scratch, stage

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"

# Matches one character of a script written without spaces: Thai, Lao, Burmese, Khmer, kana or Han.
# A single range covering all of them is checked first, which is much faster.
_UNSPACED_SCRIPT_PATTERN = r"[\u0E00-\u9FFF](?<=[\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3041-\u30FA\u3400-\u9FFF])"

# Allows for floating-point error when comparing weights.
_TOLERANCE_FACTOR = 1 - 1e-6

# Columns that define an item's passages: its hash, shingle count and words per shingle.
_ITEM_SHAPE_COLUMNS = ["item", "span", "width"]


@dataclass(frozen=True)
class LeakSearchConfig:
    """Similarity settings and broadcast size limit for the leak search.

    Similarity is the weighted Jaccard index of the two sets of ``shingle_words``-word shingles; an
    item with fewer words is a single shingle. The item's shingles are weighted by inverse item
    frequency, and shingles that are not in the item get the maximum weight.

    Shingles found in more than ``template_items`` items count as template text, unless the item has
    no rarer ones. Template text alone is never a leak, whatever its length: a passage must also
    contain ``min_similarity / 2`` of the weight of the item's non-template shingles.

    Each broadcast is limited to about ``index_rows_per_pass`` rows of a few numbers each. A larger
    index is split into passes, and the corpus is read once per pass.
    """

    min_similarity: float = 0.5
    shingle_words: int = 3
    template_items: int = 10
    index_rows_per_pass: int = 1_000_000

    def __post_init__(self) -> None:
        if not 0 < self.min_similarity <= 1 or self.shingle_words < 1:
            raise ValueError(
                "min_similarity must lie in (0, 1], and shingle_words be positive"
            )


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, search: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return the best passage for each matching document and item; ties go to the earliest.

    The columns are the document key, ``doc_id``, ``item_id``, ``similarity`` and the zero-based
    ``first_word``. Words are lowercased runs of letters and digits, or single characters in scripts
    without spaces. A passage has as many words as the whole item, unless it is truncated by a
    document boundary. Texts and items may have any length; a one-word item matches every document
    that contains the word.

    Null or wordless texts and items never match, and an empty table yields no rows. Duplicate rows
    in either table count once, null ids are preserved, and extra columns are ignored.
    """
    tokenized = benchmark.select("item_id", _tokenize().alias("words")).filter(
        F.size("words") > 0
    )
    width = F.least(F.size("words"), F.lit(search.shingle_words))
    shape_columns = {
        "item": F.xxhash64("words"),
        "span": F.size("words") - width + 1,
        "width": width,
    }
    with workspace(docs.sparkSession, "leaks") as scratch:
        items = tokenized.distinct().withColumns(shape_columns)
        items, widths = scratch.stage_measured(items, "items", F.collect_set("width"))
        shingles = _build_weighted_shingles(items.drop("item_id").distinct(), search)
        shingles, anchor_count = scratch.stage_measured(
            shingles, "shingles", F.count("share")
        )

        num_passes = max(1, math.ceil(anchor_count / search.index_rows_per_pass))
        pass_matches = []
        for pass_index in range(num_passes):
            pass_shingles = shingles.filter(
                F.pmod("item", F.lit(num_passes)) == pass_index
            )
            regions = _find_candidate_regions(
                docs, pass_shingles, widths or [search.shingle_words]
            )
            regions = scratch.stage(
                _with_words(regions, docs, search, scratch), "regions"
            )
            pass_matches.append(
                skew_join(
                    regions,
                    _find_best_passages(regions, pass_shingles, search),
                    "content",
                )
            )

        matches = skew_join(
            union_all(pass_matches), items.select("item", "item_id"), "item"
        )
        first_word = F.greatest(F.col("origin") + F.col("start"), F.lit(0)).alias(
            "first_word"
        )
        best = F.min(F.struct((-F.col("similarity")).alias("negated"), first_word))
        leaks = matches.groupBy(*DOC_KEY, "doc_id", "item_id").agg(
            (-best["negated"]).alias("similarity"),
            best["first_word"].alias("first_word"),
        )
        return stage(leaks, "leaks")


def flag_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``item_ids`` and max ``similarity`` per row of ``docs``.

    A clean document has empty ``item_ids`` and a similarity of 0.
    """
    leaks_by_doc = find_leaks(docs, benchmark, **options).groupBy(*DOC_KEY)
    summary = leaks_by_doc.agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        F.max("similarity").alias("best"),
    )
    return skew_join(with_key(docs, "doc_id"), summary, DOC_KEY, "left").select(
        "doc_id",
        F.isnotnull("best").alias("contaminated"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        F.zeroifnull("best").alias("similarity"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop the rows of ``docs`` that ``find_leaks`` matches, preserving all columns."""
    return drop_documents(docs, find_leaks(docs, benchmark, **options))


def _tokenize() -> Column:
    spaced_text = F.regexp_replace(
        F.lower(text_or_empty()), _UNSPACED_SCRIPT_PATTERN, " $0 "
    )
    return F.regexp_extract_all(spaced_text, F.lit(_WORD_PATTERN), 0)


def _explode_positions(last_index: Column) -> Column:
    return F.explode(F.when(last_index >= 0, F.sequence(F.lit(0), last_index)))


def _with_shingles(df: DataFrame, search: LeakSearchConfig) -> DataFrame:
    """Explode ``words`` into one hashed ``shingle`` of ``width`` words per position ``at``."""
    positions = df.withColumn(
        "at", _explode_positions(F.size("words") - F.col("width"))
    )
    # xxhash64 skips nulls, so words beyond the shingle width do not affect the hash.
    words = [
        F.when(F.col("width") > n, F.get("words", F.col("at") + n))
        for n in range(search.shingle_words)
    ]
    return positions.withColumn("shingle", F.xxhash64(*words))


def _build_weighted_shingles(items: DataFrame, search: LeakSearchConfig) -> DataFrame:
    """Return each item's shingles with their inverse item frequency ``weight`` and item totals.

    ``own`` is the weight of a non-template shingle. Anchors also have a ``share``, scaled so that
    the shares in any passage that matches the item sum to at least 1.
    """
    char_count = F.length(F.array_join(F.slice("words", F.col("at") + 1, "width"), ""))
    shingles = _with_shingles(items, search).select(
        *_ITEM_SHAPE_COLUMNS, "shingle", char_count.alias("letters")
    )
    shingles = shingles.distinct()
    item_count = F.lit(items.count())
    item_freq = F.col("count")
    item_window = Window.partitionBy("item")
    weight = F.log1p(item_count / item_freq)
    is_non_template = (item_freq <= search.template_items) | (
        item_freq == F.min(item_freq).over(item_window)
    )
    weighted = skew_join(
        shingles, shingles.groupBy("shingle").count(), "shingle"
    ).withColumns(
        {
            "weight": weight,
            "own": F.when(is_non_template, weight),
            "top_weight": F.log1p(item_count),
        }
    )
    # Break weight ties by length, since shorter shingles are likely more common in the corpus.
    cumulative_weight = F.sum("own").over(
        item_window.orderBy("weight", "letters", "shingle")
    )
    total_weight = F.sum("weight").over(item_window)
    non_template_weight = F.sum("own").over(item_window)
    min_non_template = non_template_weight * search.min_similarity / 2
    min_overlap = F.greatest(
        min_non_template,
        non_template_weight - total_weight * (1 - search.min_similarity),
    )
    totals = {
        "item_weight": total_weight,
        "own_needed": min_non_template,
        "needed": min_overlap,
    }
    flagged = weighted.withColumns(
        {**totals, "is_anchor": cumulative_weight > min_overlap / 2}
    )
    unindexed_weight = F.zeroifnull(
        F.sum(F.when(~F.col("is_anchor"), F.col("own"))).over(item_window)
    )
    share = F.when(
        F.col("is_anchor"), F.col("own") / (F.col("needed") - unindexed_weight)
    )
    return flagged.withColumn("share", share).drop(
        "count", "letters", "needed", "is_anchor"
    )


def _find_candidate_regions(
    docs: DataFrame, shingles: DataFrame, widths: Sequence[int]
) -> DataFrame:
    """Find the regions with enough anchor weight. ``origin`` is a region's first start position."""
    position, span = F.col("at"), F.col("span")
    word_positions = with_key(docs, _tokenize().alias("words")).withColumn(
        "at", _explode_positions(F.size("words") - 1)
    )
    hashes = [
        F.xxhash64(*(F.get("words", position + n) for n in range(width)))
        for width in widths
    ]
    doc_shingles = word_positions.select(
        *DOC_KEY, "at", F.explode(F.array(*hashes)).alias("shingle")
    )
    anchor_index = shingles.filter(F.isnotnull("share")).select(
        "shingle", *_ITEM_SHAPE_COLUMNS, "share"
    )
    origins = F.sequence(
        position - span + 1 - F.pmod(position + 1, span),
        position - position % span,
        span,
    )
    hits = doc_shingles.join(F.broadcast(anchor_index), "shingle").withColumn(
        "origin", F.explode(origins)
    )
    regions = hits.groupBy(*DOC_KEY, *_ITEM_SHAPE_COLUMNS, "origin").agg(
        F.sum("share").alias("shares")
    )
    return regions.filter(F.col("shares") >= _TOLERANCE_FACTOR)


def _with_words(
    regions: DataFrame, docs: DataFrame, search: LeakSearchConfig, scratch: Scratch
) -> DataFrame:
    """Add ``doc_id``, ``words`` and a ``content`` hash to each region.

    ``lead`` is the number of the region's positions that fall before the start of the document.
    """
    doc_regions = regions.groupBy(*DOC_KEY).agg(
        F.collect_list(F.struct(*_ITEM_SHAPE_COLUMNS, "origin")).alias("regions")
    )
    doc_regions, region_count = scratch.stage_measured(
        doc_regions, "hopeful", F.sum(F.size("regions"))
    )
    if (region_count or 0) <= search.index_rows_per_pass:
        doc_regions = F.broadcast(doc_regions)
    candidate_docs = skew_join(with_key(docs, "doc_id", "text"), doc_regions, DOC_KEY)
    exploded = candidate_docs.withColumn("words", _tokenize()).select(
        *DOC_KEY, "doc_id", "words", F.inline("regions")
    )
    left_padding = F.greatest(-F.col("origin"), F.lit(0))
    length = 2 * F.col("span") + F.col("width") - 2 - left_padding
    words = F.slice("words", F.col("origin") + left_padding + 1, length)
    sliced = exploded.withColumns({"lead": left_padding, "words": words})
    return sliced.withColumn("content", F.xxhash64("item", "lead", "words"))


def _find_best_passages(
    regions: DataFrame, shingles: DataFrame, search: LeakSearchConfig
) -> DataFrame:
    """Return the best ``similarity`` and its ``start`` for each ``content`` that matches its item.

    A shingle occurrence counts only for the passages in which it is the first occurrence, so it is
    added to the running sums at one start position and subtracted at another.
    """
    unique_regions = regions.select(
        "content", *_ITEM_SHAPE_COLUMNS, "lead", "words"
    ).distinct()
    position = (F.col("at") + F.col("lead")).alias("place")
    region_shingles = _with_shingles(unique_regions, search).select(
        "content", "item", "span", "shingle", position
    )
    weights = shingles.select("item", "shingle", "weight", "own")
    weighted = skew_join(
        region_shingles, weights, ["item", "shingle"], "left"
    ).repartition("content")

    prev_position = F.lag("place", 1, -1).over(
        Window.partitionBy("content", "shingle").orderBy("place")
    )
    add_at = F.greatest(prev_position, F.col("place") - F.col("span")) + 1
    remove_at = F.col("place") + 1
    deltas = weighted.withColumn(
        "signs", F.create_map(F.lit(1), add_at, F.lit(-1), remove_at)
    )
    deltas = deltas.select("*", F.explode("signs").alias("sign", "start")).filter(
        "start < span"
    )

    def running_sum(value: Column) -> Column:
        window = Window.partitionBy("content").orderBy("start")
        return F.sum(F.col("sign") * F.zeroifnull(value)).over(window)

    sums = deltas.select(
        *("content", "item", "start"),
        running_sum(F.col("weight")).alias("shared"),
        running_sum(F.col("own")).alias("own"),
        running_sum(F.isnull("weight").cast("int")).alias("foreign"),
    )
    totals = shingles.select(
        "item", "item_weight", "own_needed", "top_weight"
    ).distinct()
    union_weight = F.col("item_weight") + F.col("foreign") * F.col("top_weight")
    # Round so that the result does not depend on floating-point summation order.
    similarity = F.round(F.col("shared") / union_weight, 9)
    matches = skew_join(sums, totals, "item").filter(
        (F.col("own") >= F.col("own_needed") * _TOLERANCE_FACTOR)
        & (similarity >= search.min_similarity)
    )
    best = F.min(F.struct((-similarity).alias("negated"), "start"))
    return matches.groupBy("content").agg(
        (-best["negated"]).alias("similarity"), best["start"].alias("start")
    )
