"""Group rare spelling variants under frequent words at edit distance 1.

Each word is split in two, optionally skipping one character at the split point. The prefix is a
node in the trie of all words, and the suffix is a node in the trie of the reversed words. Two
words differ by one substitution if and only if they share a node pair with both skipping a
character, and by one insertion if and only if they share a node pair with only one skipping.
See Belazzougui, "Faster and space-optimal edit distance 1 dictionary" (2009).

Node IDs are collision-free, so matches need no verification. A node pair has at most one word per
alphabet character, plus one. Neighbour counts and the best form are aggregated per node pair,
without materializing word pairs.
"""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grantmill.llm.corpus import workspace
from grantmill.llm.trie_nodes import shared_prefix_nodes
from grantmill.operators.joins import skew_join
from grantmill.sources.staging import Scratch, stage

LATIN_LETTERS = "[A-Za-zÀ-ÿ]"


def extract_word_occurrences(
    docs: DataFrame, min_length: int = 7, letters: str = LATIN_LETTERS
) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each maximal run of at least ``min_length`` ``letters``.

    Only ASCII letters are lowercased. Null and empty texts yield no words, long texts are not
    truncated, and duplicate rows each contribute their own occurrences.
    """
    tokens = F.regexp_extract_all("text", F.lit(f"{letters}{{{min_length},}}+"), 0)
    token = F.col("run")
    # translate() is slow, so use it only for non-ASCII tokens.
    word = F.when(F.octet_length(token) == F.length(token), F.lower(token)).otherwise(
        F.translate(token, string.ascii_uppercase, string.ascii_lowercase)
    )
    return docs.select("doc_id", F.explode(tokens).alias("run")).select(
        "doc_id", word.alias("word")
    )


def group_spellings(
    occurrences: DataFrame,
    min_length: int = 7,
    min_count: int = 2,
    min_ratio: float = 10,
    block_words: int = 32_768,
) -> DataFrame:
    """Map spelling variants to their canonical forms.

    Returns one row per distinct ``word`` with at least ``min_length`` code points and at least
    ``min_count`` occurrences. ``n`` counts its occurrences, and ``n_near`` counts its neighbours:
    words that differ by one inserted, deleted or substituted code point. The most frequent
    neighbour, with ties broken by code-point order, becomes its ``form`` if ``form_n`` is at least
    ``min_ratio`` times ``n``; otherwise both columns are null. ``root`` is the end of the chain of
    forms, or the word itself if it has no form.

    Null words and other columns are ignored, there is no maximum word length, and empty input
    returns no rows. ``block_words`` limits memory per task and does not affect results.
    """
    if min_ratio <= 1:
        raise ValueError("min_ratio must exceed 1, or forms could lead in a circle")
    counts = occurrences.filter(F.length("word") >= min_length).groupBy("word").count()
    frequent = (
        counts.toDF("word", "n")
        .filter(F.col("n") >= min_count)
        .orderBy(F.desc("n"), "word")
    )
    # IDs follow the sort order, so the candidate with the lowest ID is the preferred form.
    ranked = frequent.withColumn("id", F.monotonically_increasing_id())
    stats = F.array(
        F.count("*"), *(F.zeroifnull(F.max(c)) for c in (F.length("word"), "n"))
    )

    with workspace(occurrences.sparkSession, "spellings") as scratch:
        words, (n_words, max_length, max_count) = scratch.stage_measured(
            ranked, "words", stats
        )

        def build_trie_nodes(spelling: Column, output_col: str) -> DataFrame:
            with_spelling = words.withColumn("spelling", spelling)
            nodes = shared_prefix_nodes(
                with_spelling, n_words, max_length, block_words, scratch
            )
            return nodes.toDF("id", output_col)

        with_nodes = words.join(build_trie_nodes(F.col("word"), "prefixes"), "id")
        with_nodes = with_nodes.join(
            build_trie_nodes(F.reverse("word"), "suffixes"), "id"
        )
        neighbours = scratch.stage(
            _aggregate_neighbours(_build_node_pairs(with_nodes)), "near"
        )

        form_lookup = words.select("id", "word", "n").toDF("best", "form", "form_n")
        forms = skew_join(neighbours.join(words, "id"), form_lookup, "best")
        forms = forms.filter(F.col("form_n") >= min_ratio * F.col("n"))
        forms = scratch.stage(forms.select("id", "best", "form", "form_n"), "forms")
        forms = _resolve_roots(forms, max_count / max(min_count, 1), min_ratio, scratch)

        joined = words.join(neighbours, "id", "left").join(forms, "id", "left")
        root = F.coalesce("root", "word")
        n_near = F.zeroifnull("n_near")
        columns = [
            "word",
            "form",
            root.alias("root"),
            "n",
            n_near.alias("n_near"),
            "form_n",
        ]
        return stage(joined.select(*columns), "spellings")


def _build_node_pairs(words: DataFrame) -> DataFrame:
    """Return the ``prefix`` node, ``suffix`` node and ``skips`` flag for each split of each word.

    Splits with a node unique to one word cannot match and are omitted. Deleting any character in a
    run of identical characters gives the same word, so only the first such split sets ``shortens``.
    """
    splits = words.withColumn("skipped", F.explode(F.lit([0, 1])))
    remaining_length = F.length("word") - F.col("skipped")
    split_pos = F.col("cut")
    first = F.greatest(remaining_length - F.size("suffixes") + 1, F.lit(0))
    last = F.least(remaining_length, F.size("prefixes") - 1)
    splits = splits.withColumns(
        {"rest": remaining_length, "letters": F.split("word", "")}
    )
    splits = splits.withColumn(
        "cut", F.explode(F.when(first <= last, F.sequence(first, last)))
    )
    skips_char = F.col("skipped") == 1
    is_repeated_char = F.get("letters", split_pos - 1).eqNullSafe(
        F.get("letters", split_pos)
    )
    return splits.select(
        "id",
        F.get("prefixes", split_pos).alias("prefix"),
        F.get("suffixes", F.col("rest") - split_pos).alias("suffix"),
        skips_char.alias("skips"),
        (skips_char & ~is_repeated_char).alias("shortens"),
    )


def _aggregate_neighbours(pairs: DataFrame) -> DataFrame:
    """Return the neighbour count ``n_near`` and the ``best`` ID for each word with neighbours.

    ``best`` is the lowest ID among the word and its neighbours.
    """
    pair_window = Window.partitionBy("prefix", "suffix")
    pair_stats = pairs.select(
        "*",
        F.count("*").over(pair_window).alias("words"),
        F.count_if("skips").over(pair_window).alias("skipping"),
        F.count_if("shortens").over(pair_window).alias("longer"),
        F.min("id").over(pair_window).alias("best"),
    )
    n_neighbours = (
        F.when(F.col("shortens"), F.col("words") - 1)
        .when(F.col("skips"), F.col("skipping") - 1)
        .otherwise(F.col("longer"))
    )
    per_word = pair_stats.filter(F.col("words") > 1).groupBy("id")
    return per_word.agg(
        F.sum(n_neighbours).alias("n_near"), F.min("best").alias("best")
    )


def _resolve_roots(
    forms: DataFrame, max_ratio: float, min_ratio: float, scratch: Scratch
) -> DataFrame:
    """Resolve each form's ``root`` by pointer jumping, doubling the hop count in each iteration.

    Counts grow by a factor of at least ``min_ratio`` per hop and at most ``max_ratio`` overall, so
    the number of iterations is known in advance.
    """
    forms = forms.withColumn("root", F.col("form"))
    hops = 1
    while min_ratio ** (hops + 1) <= max_ratio:
        parents = forms.select(
            F.col("id").alias("best"), F.struct("best", "root").alias("onward")
        )
        ancestor = F.coalesce("onward", F.struct("best", "root"))
        joined = skew_join(forms, parents, "best", "left")
        joined = joined.withColumns(
            {"best": ancestor["best"], "root": ancestor["root"]}
        )
        forms = scratch.stage(joined.drop("onward"), "roots")
        hops = 2 * hops
    return forms.drop("best")
