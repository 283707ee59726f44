"""Near-duplicate detection using a vertically partitioned similarity join on shingle sets.

The global shingle order is partitioned into fragments. Two texts are compared per fragment, and
the partial overlaps are summed. Prefix filtering limits comparisons to texts that share a rare
shingle early enough in both sets to reach the threshold. See Rong et al., "Fast and scalable
distributed set similarity joins for big data analytics" (2017).

A large cluster of near duplicates has too many links to enumerate. Texts that share a rare shingle
are therefore first compared only with a representative (the most typical of them), which connects
most of the cluster. A final pass compares all candidates that are still unconnected, so no link
that would change a group is missed. Use ``near_duplicate_links`` to compare all candidates and
get every link.

Texts generated from the same template have no rare shingles, so most become candidate pairs. Each
text carries a bitmap with the parity of its shingle count in about a thousand fine-grained
fragments. Every differing bit implies a differing shingle, so dissimilar pairs are pruned as they
are generated, before they are shuffled or their shingles are fetched.
"""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantmill.graph.components import contract_graph
from grantmill.graph.labels import apply_merges
from grantmill.llm.corpus import (
    DOC_KEY,
    content_hash,
    keep_documents,
    text_or_empty,
    with_key,
    workspace,
)
from grantmill.llm.shingle_order import PARITY_WORDS, order_shingles
from grantmill.operators.joins import skew_join
from grantmill.operators.ranking import top_k_per_group
from grantmill.sources.staging import Scratch, stage

# Target salt bucket size when distributing texts that share a prefix shingle across tasks.
_TEXTS_PER_SALT = 1024
# Representative passes repeat while they make progress and more than this many pairs per text
# remain. At or below this limit, comparing the remaining pairs is cheaper than another pass.
_MEETINGS_PER_TEXT = 256

_ENTRY = ["outside", "typicality", "node", "label", "size", "largest_partner"]
_OUTLINE = ["unshared", "parities"]


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 5, threshold: Fraction = Fraction(4, 5)
) -> DataFrame:
    """Assign each row to a connected component of near-duplicate documents.

    Returns the document key, ``doc_id``, ``n_shingles``, ``component_id``, ``component_size`` and
    ``first``. A component's ID is its lowest ``doc_id`` (nulls last); ``first`` flags that document.

    Text is tokenized on ASCII whitespace, with A-Z lowercased. Two documents are linked if their
    shingle sets have a Jaccard similarity of at least ``threshold``. A text with fewer than
    ``shingle_words`` words forms a single shingle.

    Null and blank texts have no shingles or links, and long texts are not truncated. Duplicate rows
    each produce an output row, other columns are ignored, and empty input returns no rows.
    """
    with workspace(docs.sparkSession, "jaccard") as scratch:
        texts, sets, count = _build_shingle_sets(
            docs, shingle_words, threshold, scratch
        )
        labels = apply_merges(
            sets.select("node"),
            _compute_component_merges(sets, count, threshold, scratch),
        )
        text_metadata = texts.select("node", "address").join(
            sets.select("node", "size"), "node"
        )
        text_metadata = text_metadata.join(labels, "node")
        keyed_docs = with_key(docs, "doc_id", content_hash().alias("address"))
        group_key = (
            F.when(F.col("size") > 0, F.array("label"))
            .otherwise(F.array(*DOC_KEY))
            .alias("group")
        )
        members = skew_join(keyed_docs, text_metadata, "address").select(
            *DOC_KEY, "doc_id", "size", group_key
        )
        members = stage(members, "near-duplicates")

    groups = members.groupBy("group").agg(
        F.min(F.struct(*DOC_KEY)).alias("lowest"),
        F.min("doc_id").alias("component_id"),
        F.count("*").alias("component_size"),
    )
    return skew_join(members, groups, "group").select(
        *DOC_KEY,
        "doc_id",
        F.col("size").alias("n_shingles"),
        "component_id",
        "component_size",
        (F.struct(*DOC_KEY) == F.col("lowest")).alias("first"),
    )


def drop_near_duplicates(
    docs: DataFrame, originals: DataFrame | None = None, **options
) -> DataFrame:
    """Keep one row of ``docs``, with all columns, per group from ``find_near_duplicate_groups``.

    Line deduplication reduces a near duplicate to its differing lines, which no longer resemble
    any other text. To catch these, pass the unmodified documents as ``originals``; a document must
    then also be first in its group among the originals. Its original is the row with the same
    ``doc_id`` that contains all its lines. If there is none, only its current text is considered.
    """
    canonical_docs = find_near_duplicate_groups(docs, **options).filter(F.col("first"))
    if originals is not None:
        canonical_docs = canonical_docs.join(
            _find_duplicates_by_original(docs, originals, **options),
            DOC_KEY,
            "left_anti",
        )
    return keep_documents(docs, canonical_docs)


def near_duplicate_links(
    docs: DataFrame, shingle_words: int = 5, threshold: Fraction = Fraction(4, 5)
) -> DataFrame:
    """Return one row per pair of distinct texts linked as in ``find_near_duplicate_groups``.

    Structs ``a`` and ``b`` hold the key and ``doc_id`` of each text's first document, plus
    ``copies``, the number of rows with that text. ``a`` has the lower key. ``n_links`` is the number
    of row pairs the link represents. Exact duplicates of a non-blank text also link to each other
    but are not listed. A cluster of n distinct near duplicates yields up to n (n - 1) / 2 rows.
    """
    with workspace(docs.sparkSession, "jaccard") as scratch:
        texts, sets, _ = _build_shingle_sets(docs, shingle_words, threshold, scratch)
        sets = sets.filter(F.size("prefix") > 0)
        entries = scratch.stage(
            _filter_unresolved_entries(_build_prefix_index(sets, threshold), sets),
            "unsettled",
        )
        # Ignore the main label so that a pair has the same (a, b) order for every shingle.
        pairs = _pair_exhaustively(entries.withColumn("outside", F.lit(True)))
        links = _links(_filter_candidate_pairs(pairs, threshold), sets, threshold)

        keyed_docs = with_key(docs, "doc_id", content_hash().alias("address"))
        first_doc = F.min(F.struct(*DOC_KEY, "doc_id")).withField(
            "copies", F.count("*")
        )
        canonical_docs = keyed_docs.groupBy("address").agg(first_doc.alias("first"))
        docs_by_node = (
            texts.select("node", "address")
            .join(canonical_docs, "address")
            .select("node", "first")
        )
        docs_by_node = scratch.stage(docs_by_node, "firsts")
        links = skew_join(links, docs_by_node.toDF("a", "one"), "a")
        links = skew_join(links, docs_by_node.toDF("b", "other"), "b").select(
            F.least("one", "other").alias("a"),
            F.greatest("one", "other").alias("b"),
            (F.col("one.copies") * F.col("other.copies")).alias("n_links"),
        )
        return stage(links, "near-duplicate-links")


def _find_duplicates_by_original(
    docs: DataFrame, originals: DataFrame, **options
) -> DataFrame:
    """Return the keys of ``docs`` whose original is a near duplicate of an earlier original."""
    line_hashes = F.transform(F.split("text", "\n"), lambda line: F.xxhash64(line))
    current_docs = with_key(docs, "doc_id", line_hashes.alias("lines")).distinct()
    current_docs = current_docs.select(
        "doc_id", "lines", F.struct(*DOC_KEY).alias("present")
    )
    matched = skew_join(originals.select("doc_id", "text"), current_docs, "doc_id")
    matched = matched.filter(F.size(F.array_except("lines", line_hashes)) == 0).drop(
        "lines"
    )
    with workspace(docs.sparkSession, "originals") as scratch:
        matched = scratch.stage(matched, "texts")
        duplicates = find_near_duplicate_groups(matched, **options).filter(
            ~F.col("first")
        )
        keys = (
            with_key(matched, "present")
            .join(duplicates, DOC_KEY, "left_semi")
            .select("present.*")
        )
        return stage(keys, "later-originals")


def _build_shingle_sets(
    docs: DataFrame, shingle_words: int, threshold: Fraction, scratch: Scratch
) -> tuple[DataFrame, DataFrame, int]:
    """Return the distinct texts with ``node`` IDs, their ordered shingle sets, and their count."""
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingle_words must be positive, and threshold must lie in (0, 1]"
        )
    texts = docs.select(text_or_empty().alias("text")).distinct()
    id_cols = {"run": F.spark_partition_id(), "node": F.monotonically_increasing_id()}
    texts = texts.withColumns({"address": content_hash(), **id_cols})
    size_metrics = F.array(F.count("*"), F.zeroifnull(F.sum(F.octet_length("text"))))
    texts, (count, total_bytes) = scratch.stage_measured(texts, "texts", size_metrics)
    sets = order_shingles(texts, count, total_bytes, shingle_words, threshold, scratch)
    return texts, scratch.stage(sets, "sets"), count


def _compute_component_merges(
    sets: DataFrame, count: int, threshold: Fraction, scratch: Scratch
) -> list[DataFrame]:
    """Compute the merges that assign the ``count`` texts one ``label`` per connected component."""
    sets = sets.filter(F.size("prefix") > 0)

    def merge_components(pairs: DataFrame) -> DataFrame:
        """Return a label for every text, including unlinked ones that a later pass may link."""
        links = _links(_filter_candidate_pairs(pairs, threshold), sets, threshold)
        links, link_count = scratch.stage_measured(links, "links", F.count("*"))
        steps = contract_graph(links, scratch, count=link_count) if link_count else []
        return apply_merges(sets.select("node"), steps)

    entries = _build_prefix_index(sets, threshold)
    merges = []
    prev_remaining = math.inf
    pair_count = F.zeroifnull(F.sum(F.when(F.col("outside"), F.col("holders"))))
    while True:
        merges.append(merge_components(_pair_with_representatives(entries)))
        label_mapping = merges[-1].toDF("label", "renamed")
        entries = skew_join(entries, label_mapping, "label").withColumn(
            "label", F.col("renamed")
        )
        entries, remaining = scratch.stage_measured(
            _filter_unresolved_entries(entries, sets), "unsettled", pair_count
        )
        if not remaining:
            return merges
        if remaining <= _MEETINGS_PER_TEXT * count or remaining > 0.9 * prev_remaining:
            return [*merges, merge_components(_pair_exhaustively(entries))]
        prev_remaining = remaining


def _build_prefix_index(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Build one entry per prefix ``shingle``, with ``largest_partner`` as the max matching set size.

    Parity bitmaps are omitted because of the row count and joined to unresolved entries later.
    """
    entries = sets.withColumn("parities", F.lit(None).cast("array<long>"))
    entries = entries.select("*", F.posexplode("prefix").alias("place", "shingle"))
    # If this is the first shingle two texts share, only it and later shingles can overlap.
    max_overlap = F.col("size") - F.col("unshared") - F.col("place")
    max_total_size = (
        max_overlap
        * (threshold.numerator + threshold.denominator)
        / threshold.numerator
    )
    singleton_cols = {"label": F.col("node"), "outside": F.lit(True)}
    return entries.withColumns(
        {"largest_partner": F.floor(max_total_size) - F.col("size"), **singleton_cols}
    )


def _filter_unresolved_entries(entries: DataFrame, sets: DataFrame) -> DataFrame:
    """Return the entries that could still link two components.

    ``outside`` flags entries that do not have their shingle's main (most frequent) label. When
    shingles occur in exactly the same texts, as in a shared passage, only the first is needed.
    """
    label_stats = entries.groupBy("shingle", "label").agg(
        F.count("*").alias("holders"),
        F.bit_xor(F.xxhash64("node")).alias("holder_hash"),
        F.min("size").alias("size"),
        F.max("largest_partner").alias("largest_partner"),
    )
    shingle_stats = label_stats.groupBy("shingle").agg(
        F.max(F.struct("holders", "label"))["label"].alias("main"),
        (F.count("*") > 1).alias("mixed"),
        F.min("size").alias("least_size"),
        F.max("largest_partner").alias("most_room"),
        F.sum("holders").alias("holders"),
        F.bit_xor("holder_hash").alias("holder_hash"),
    )
    deduped_shingles = top_k_per_group(
        shingle_stats.filter("mixed"), ["holder_hash"], [F.desc("most_room")], 1
    )
    unresolved = skew_join(
        entries.select("shingle", *_ENTRY), deduped_shingles, "shingle"
    )
    eligible = unresolved.filter("largest_partner >= least_size AND size <= most_room")
    flagged = eligible.withColumn("outside", F.col("label") != F.col("main"))
    return flagged.select("shingle", *_ENTRY, "holders").join(
        sets.select("node", *_OUTLINE), "node"
    )


def _pair_with_representatives(entries: DataFrame) -> DataFrame:
    """Pair each entry ``a`` with its shingle's most typical text ``b`` outside the main label."""
    entry = F.struct(*_ENTRY, *_OUTLINE)
    representatives = entries.groupBy("shingle").agg(F.max(entry).alias("b"))
    return skew_join(
        entries.select("shingle", entry.alias("a")), representatives, "shingle"
    )


def _pair_exhaustively(entries: DataFrame) -> DataFrame:
    """Pair each ``outside`` entry ``a`` with its shingle's other entries using a salted self-join.

    Entries with the main label are never paired with each other.
    """
    num_salts = F.ceil(F.col("holders") / _TEXTS_PER_SALT)
    entry = F.struct(*_ENTRY, *_OUTLINE)
    all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    replicated = entries.filter("outside").select("shingle", all_salts, entry)
    salted = entries.select("shingle", F.pmod(F.xxhash64("node"), num_salts), entry)
    join_keys = ["shingle", "salt"]
    pairs = skew_join(
        replicated.toDF(*join_keys, "a"), salted.toDF(*join_keys, "b"), join_keys
    )
    return pairs.filter("NOT b.outside OR a.label > b.label")


def _filter_candidate_pairs(pairs: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the distinct pairs that pass the set size and parity bitmap filters."""
    hamming_distances = (
        F.expr(f"bit_count(a.parities[{n}] ^ b.parities[{n}])")
        for n in range(PARITY_WORDS)
    )
    min_symmetric_diff = F.expr("a.unshared + b.unshared") + F.zeroifnull(
        sum(hamming_distances)
    )
    max_diff_ratio = (1 - threshold) / (1 + threshold)
    candidates = pairs.filter(
        "a.label != b.label AND a.size <= b.largest_partner AND b.size <= a.largest_partner"
    ).filter(
        min_symmetric_diff * max_diff_ratio.denominator
        <= F.expr("a.size + b.size") * max_diff_ratio.numerator
    )
    node_pairs = candidates.select("a.node", "b.node", F.array("a.label", "b.label"))
    return node_pairs.toDF("a", "b", "labels").distinct()


def _links(candidates: DataFrame, sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Sum per-fragment overlaps and return the labels of pairs that meet the Jaccard threshold."""
    segments = sets.select("node", "size", F.inline("segments"))
    left_segments = skew_join(
        candidates, segments.toDF("a", "a_size", "fragment", "in_a"), "a"
    )
    segment_pairs = skew_join(
        left_segments,
        segments.toDF("b", "b_size", "fragment", "in_b"),
        ["b", "fragment"],
    )
    overlaps = segment_pairs.groupBy(
        "a", "b", "labels", (F.col("a_size") + F.col("b_size")).alias("sizes")
    ).agg(F.sum(F.size(F.array_intersect("in_a", "in_b"))).alias("overlap"))
    union_size = F.col("sizes") - F.col("overlap")
    meets_threshold = (
        F.col("overlap") * threshold.denominator >= union_size * threshold.numerator
    )
    return (
        overlaps.filter(meets_threshold)
        .select(F.get("labels", 0), F.get("labels", 1))
        .toDF("a", "b")
    )
