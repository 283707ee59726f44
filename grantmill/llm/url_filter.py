"""Allow and block lists for URLs, applied without joining or shuffling the pages."""

import math
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grantmill.llm.bloom_cascade import BloomCascade
from grantmill.sources.staging import stage

VERDICTS = ("allow", "block")

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def create_rules_df(
    spark: SparkSession, rules: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame for ``filter_urls`` from a short list of (verdict, host, path) rules."""
    rows = F.array(*(F.struct(*map(F.lit, rule)) for rule in rules))
    return spark.range(1).select(
        F.inline(
            rows.cast("array<struct<verdict: string, host: string, path: string>>")
        )
    )


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    rules_per_pass: int = 2_000_000,
) -> DataFrame:
    """Return each ``page_id`` with the ``host``, ``path``, ``rule`` and ``verdict`` of its ``url``.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#``, with ASCII letters lowercased. The
    path follows, up to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.

    ``rules`` has ``verdict``, ``host`` and ``path`` columns. A rule matches its host and all
    subdomains when its path is a prefix of the URL's path. The longest match takes precedence, and
    ties resolve to block. With no match, ``rule`` is null and the verdict is ``default``. A null
    rule path is treated as empty. Rules with no host, an unknown verdict, or a non-empty path not
    starting with ``/`` are ignored. Duplicate pages are preserved, URLs may have any length, other
    columns are ignored, and empty input produces empty output.

    The candidate rules of all pages form the key universe of a Bloom filter cascade, which gives
    exact membership tests against ``rules``. The cascade is sent to every task, so it is limited to
    about ``rules_per_pass`` rules (16 MB by default); larger rule sets take multiple passes.
    """
    if default not in VERDICTS:
        raise ValueError(f"default must be one of {VERDICTS}")
    rules = _normalize_valid_rules(rules)
    # Safe to collect: the size of both sets is bounded by the length of the longest rule.
    n_rules, host_depths, path_lengths = rules.agg(
        F.count("*"),
        F.collect_set(F.size(F.split("host", r"\."))),
        F.collect_set(F.length("path")),
    ).first()
    candidates = _candidate_rules(host_depths, path_lengths)
    rule_keys = rules.select(
        _key(F.col("verdict"), F.concat("host", "path")).alias("key")
    )

    url = F.coalesce("url", F.lit(""))
    result = pages.select(
        "page_id",
        _ascii_lower(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)).alias("host"),
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
        F.lit(None)
        .cast("struct<length: int, verdict: string, rule: string>")
        .alias("best"),
    )
    universe = result.select(F.inline(candidates)).select(
        _key(F.col("verdict"), F.col("rule"))
    )
    universe_size = pages.count() * len(host_depths) * len(path_lengths) * len(VERDICTS)
    n_passes = math.ceil(n_rules / rules_per_pass)
    for pass_idx in range(n_passes):
        pass_keys = rule_keys.filter(
            F.pmod(F.xxhash64("key"), F.lit(n_passes)) == pass_idx
        )
        cascade = BloomCascade.build(pass_keys, universe, universe_size)
        previous = stage(result, "judged-urls") if pass_idx else result
        result = previous.withColumn(
            "best", F.greatest("best", _best_matching_rule(candidates, cascade))
        )

    verdict = F.coalesce("best.verdict", F.lit(default))
    return result.select(
        "page_id", "host", "path", "best.rule", verdict.alias("verdict")
    )


def _normalize_valid_rules(rules: DataFrame) -> DataFrame:
    path = F.coalesce("path", F.lit(""))
    is_valid = F.col("verdict").isin(*VERDICTS) & F.col("host").rlike(r"\A[^/]+\z")
    return rules.filter(is_valid & path.rlike(r"\A(/|\z)")).select(
        "verdict", _ascii_lower(F.col("host")).alias("host"), path.alias("path")
    )


def _candidate_rules(host_depths: Sequence[int], path_lengths: Sequence[int]) -> Column:
    """Generate all rules that could match a page for these host label counts and path lengths."""

    def build_rules_at_depth(depth: Column) -> Column:
        domain = F.call_function("substring_index", F.col("host"), F.lit("."), -depth)
        return F.transform(
            F.lit(sorted(path_lengths)).cast("array<int>"),
            lambda length: F.concat(domain, F.left("path", length)),
        )

    def with_verdicts(rule: Column) -> Column:
        length, rule = F.length(rule).alias("length"), rule.alias("rule")
        return F.array(
            *(F.struct(length, F.lit(v).alias("verdict"), rule) for v in VERDICTS)
        )

    rules = F.flatten(
        F.transform(F.lit(sorted(host_depths)).cast("array<int>"), build_rules_at_depth)
    )
    return F.flatten(F.transform(F.array_distinct(rules), with_verdicts))


def _best_matching_rule(candidates: Column, cascade: BloomCascade) -> Column:
    matches = F.filter(
        candidates, lambda c: cascade.contains(_key(c["verdict"], c["rule"]))
    )
    return F.array_max(matches)


def _key(verdict: Column, rule: Column) -> Column:
    return F.concat_ws(" ", verdict, rule)


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
