"""Queries that run each operator on the full tables in a corpus directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grantmill.llm.conversation_trie import PrefixTrie, build_prefix_trie
from grantmill.llm.corpus import read_table, workspace
from grantmill.llm.decontamination import flag_contaminated
from grantmill.llm.jaccard_join import find_near_duplicate_groups
from grantmill.llm.language_id import train_language_model
from grantmill.llm.line_dedup import delete_repeated_lines
from grantmill.llm.mixing import cycling_weights, plan_mix
from grantmill.llm.quality import evaluate_quality
from grantmill.llm.quality_classifier import train_quality_model
from grantmill.llm.secret_scan import BASE_RULES, BlobLedger, find_secrets
from grantmill.llm.spelling_variants import group_spellings, extract_word_occurrences
from grantmill.llm.substring_dedup import count_passage_words, remove_repeated_strings
from grantmill.llm.toxicity import train_toxicity_model
from grantmill.llm.url_filter import filter_urls, create_rules_df
from grantmill.sources.staging import new_staging_path, stage

URL_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)

SOURCE_WEIGHTS = (1, 2, 3)


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's counts and results for the base rules and per-language cutoffs."""
    docs, labels = (
        read_table(spark, tables_dir, name) for name in ("documents", "labels")
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    result_cols = ["base_failed", "kept", "broken_rules", "risk_bound"]
    return evaluate_quality(docs, labels).select("doc_id", *count_cols, *result_cols)


def decontamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items and list the matching items."""
    docs, benchmark = (
        read_table(spark, tables_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contaminated(docs, benchmark)


def secret_scan(
    spark: SparkSession, tables_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Return each document's ``spans`` as ``kind:start:end``, plus base-rule counts and digest.

    Without a ``ledger_dir`` the ledger starts empty, so every distinct text is scanned.
    """
    ledger = BlobLedger(spark, ledger_dir or new_staging_path(spark, "ledger"))
    findings = find_secrets(read_table(spark, tables_dir, "documents"), ledger)
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    return findings.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def language_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict each document's language, with 25% of documents ``held_out`` for evaluation."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = _in_fold(2, of=4)
    model = train_language_model(docs.filter(~held_out))
    return model.predict(docs.select("doc_id", held_out.alias("held_out"), "text"))


def substring_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove repeated 400-byte substrings; return removal statistics and the remaining ``text``.

    ``n_passage_words`` counts the remaining words in repeated passages of over 50 words that are
    below the 400-byte threshold. ``has_repeats`` flags documents with either kind of repeat. If a
    removal splits a multi-byte character, ``text`` has U+FFFD; ``kept_sha256`` hashes raw bytes.
    """
    with workspace(spark, "remains"):
        deduplicated = remove_repeated_strings(
            read_table(spark, tables_dir, "documents")
        ).select(
            "doc_id",
            "n_bytes",
            (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
            F.size("spans").cast("long").alias("n_spans"),
            F.sha2("kept", 256).alias("kept_sha256"),
            F.make_valid_utf8(F.col("kept").cast("string")).alias("text"),
        )
        counts = count_passage_words(stage(deduplicated, "remains"))
    return counts.withColumn(
        "has_repeats", F.col("n_removed") + F.col("n_passage_words") > 0
    )


def url_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Evaluate each page against ``URL_RULES``; pages that match no rule are allowed."""
    return filter_urls(
        read_table(spark, tables_dir, "pages"), create_rules_df(spark, URL_RULES)
    )


def jaccard_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group near-duplicate documents by Jaccard similarity >= 0.8 over five-word shingles."""
    groups = find_near_duplicate_groups(read_table(spark, tables_dir, "documents"))
    return groups.select("doc_id", "n_shingles", "component_id", "component_size")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a mix the size of the corpus."""
    docs = read_table(spark, tables_dir, "documents")
    return plan_mix(docs, cycling_weights(SOURCE_WEIGHTS)).usage()


def line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove previously seen runs of lines; return each document's ``text`` and removal counts."""
    return delete_repeated_lines(read_table(spark, tables_dir, "documents")).select(
        "doc.doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        F.zeroifnull(F.length("doc.text") - F.length("text"))
        .cast("long")
        .alias("n_removed_chars"),
        "text",
    )


def toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score each document's toxicity, with 20% of labels ``held_out`` for evaluation."""
    docs, labels = (
        read_table(spark, tables_dir, name) for name in ("documents", "labels")
    )
    held_out = _in_fold(0, of=5)
    model = train_toxicity_model(docs, labels.filter(~held_out))
    scored = model.score(docs.select("doc_id", held_out.alias("held_out"), "text"))
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    match_cols = ["n_terms", "n_misspelled", "n_quoted"]
    return scored.select("doc_id", "held_out", "score", predicted, *match_cols)


def spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Map repeated words of seven or more letters to their much more frequent canonical forms."""
    return group_spellings(
        extract_word_occurrences(read_table(spark, tables_dir, "documents"))
    )


def quality_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score each document's quality, with 20% of labels ``held_out`` for evaluation."""
    docs, labels = (
        read_table(spark, tables_dir, name) for name in ("documents", "labels")
    )
    held_out = _in_fold(0, of=5)
    model = train_quality_model(docs, labels.filter(~held_out))
    scored = model.score(docs.select("doc_id", held_out.alias("held_out"), "text"))
    predicted = (F.col("score") >= 0.3).cast("int").alias("predicted")
    attention_cols = ["n_passages", "focus_word", "focus_weight"]
    return scored.select("doc_id", "held_out", "score", predicted, *attention_cols)


def conversation_prefixes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarize each distinct turn prefix in ``conversations`` using ``describe_prefixes``."""
    return describe_prefixes(
        build_prefix_trie(read_table(spark, tables_dir, "conversations"))
    )


def describe_prefixes(trie: PrefixTrie) -> DataFrame:
    """Return each trie node's saved tokens (one per byte) and a digest of the IDs ending there."""
    digest = F.when(F.col("n_ends") > 0, F.col("ends_sha256")).otherwise(
        F.sha2(F.lit(""), 256)
    )
    nodes = trie.nodes.join(trie.end_digests(), "branch", "left").withColumn(
        "ends_sha256", digest
    )
    return nodes.withColumnRenamed("saved_bytes", "saved_tokens").drop(
        "branch", "n_ends"
    )


def _in_fold(fold: int, of: int) -> Column:
    """Check whether the CRC32 of the ``doc_id`` string maps to ``fold``; null IDs never match."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
