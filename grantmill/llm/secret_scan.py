"""Incremental secret scanning over file history, without rescanning previously seen content.

Texts are content-addressed by SHA-256. A ledger records which rule versions have scanned each
blob and where they matched. It stores only offsets, never the secrets themselves.
"""

import hashlib
import uuid
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from grantmill.llm.corpus import content_hash, text_or_empty, workspace
from grantmill.operators.joins import skew_join
from grantmill.sources.files import escape_glob, glob_paths, write_json


@dataclass(frozen=True)
class SecretRule:
    """A detection rule that finds the leftmost non-overlapping matches of a Java regex.

    ``pattern`` must never match the empty string. A match is dropped if its capture ``group``
    has fewer than ``min_length`` characters.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """A hash of all rule fields, so that editing a rule triggers a rescan of every text."""
        return hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:16]


BASE_RULES = (
    SecretRule(
        "assign",
        "(?i)(password|passwd|secret|token|api_?key)"
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# Publicly documented key and token formats.
FORMAT_RULES = (
    SecretRule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"),
    SecretRule(
        "service_token", r"gh[pousr]_[A-Za-z0-9]{36,}|xox[abprs]-[A-Za-z0-9-]{10,}"
    ),
    SecretRule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("url_password", r"://[^\s/:@]++:[^\s/@]{3,}+@"),
)

DEFAULT_RULES = BASE_RULES + FORMAT_RULES

_ENTRY = """blob binary, scanned array<string>,
    findings array<struct<rule: string, start: long, end: long>>"""
_RECEIPT = "_finished.json"


class BlobLedger:
    """An append-only directory of scan results, with one batch per scan that had pending work.

    A batch becomes visible only once its commit marker is written, so interrupted scans are
    ignored. Concurrent scans may record a (blob, rule version) pair twice, which does not affect
    results.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def entries(self) -> DataFrame:
        """Read the ``scanned`` rule versions and ``findings`` per committed batch and ``blob``."""
        commit_markers = glob_paths(
            self._spark, f"{escape_glob(self._folder)}/batch-*/{_RECEIPT}"
        )
        batch_paths = [
            escape_glob(marker.removesuffix(_RECEIPT)) for marker in commit_markers
        ]
        if batch_paths:
            return self._spark.read.schema(_ENTRY).parquet(*batch_paths)
        columns = [
            F.lit(None).cast(f.dataType).alias(f.name)
            for f in StructType.fromDDL(_ENTRY)
        ]
        return self._spark.range(1).select(*columns).limit(0)

    def update(
        self, versions: DataFrame, path: Sequence[str], rules: Sequence[SecretRule]
    ) -> int:
        """Scan the (blob, rule version) pairs missing from the ledger and return their count.

        Pending pairs are identified from content hashes alone. Each pending text is then fetched
        from one representative row, so its duplicates neither skew a task nor get scanned.
        """
        hashed = versions.select(
            content_hash().alias("blob"),
            F.xxhash64(*path).alias("holder"),
            text_or_empty().alias("text"),
        )
        blobs = hashed.groupBy("blob").agg(F.min("holder").alias("holder"))
        seen = (
            self.entries()
            .groupBy("blob")
            .agg(F.flatten(F.collect_set("scanned")).alias("seen"))
        )
        unseen = F.array_except(_rule_versions(rules), F.coalesce("seen", F.array()))
        pending = blobs.join(seen, "blob", "left").select(
            "blob", "holder", unseen.alias("scanned")
        )
        with workspace(self._spark, "secrets") as scratch:
            pending = pending.filter(F.size("scanned") > 0)
            pending, n_pairs = scratch.stage_measured(
                pending, "due", F.sum(F.size("scanned"))
            )
            if n_pairs:
                texts = hashed.join(pending, ["blob", "holder"]).dropDuplicates(
                    ["blob", "holder"]
                )
                batch_path = f"{self._folder}/batch-{uuid.uuid4().hex}"
                _scan_texts(texts, rules).write.parquet(batch_path)
                write_json(self._spark, f"{batch_path}/{_RECEIPT}", {"pairs": n_pairs})
        return n_pairs or 0

    def spans(self, rules: Sequence[SecretRule]) -> DataFrame:
        """Return each ``blob`` matched by ``rules``, with ``spans`` sorted by start, then rule."""
        findings = self.entries().select("blob", F.inline("findings"))
        rule_position = F.array_position(_rule_versions(rules), F.col("rule")).cast(
            "int"
        )
        active_findings = findings.withColumn("place", rule_position).filter(
            F.col("place") > 0
        )
        kinds = F.lit([rule.kind for rule in rules])
        spans = F.transform(
            F.sort_array(F.collect_set(F.struct("start", "place", "end"))),
            lambda span: F.struct(
                F.element_at(kinds, span["place"]).alias("kind"),
                span["start"].alias("start"),
                span["end"].alias("end"),
            ),
        )
        return active_findings.groupBy("blob").agg(spans.alias("spans"))


def find_secrets(
    versions: DataFrame,
    ledger: BlobLedger,
    path: Sequence[str] = ("doc_id",),
    rules: Sequence[SecretRule] = DEFAULT_RULES,
) -> DataFrame:
    """Update ``ledger`` and return each row's ``path`` columns, ``blob`` and ``spans``.

    ``versions`` has one ``text`` per path, or per path and revision. Each span has a ``kind`` and
    covers a full match in code points, from a 0-based ``start`` to an exclusive ``end``. Spans of
    different kinds may overlap. Null and empty texts have no spans, and long texts are not
    truncated. Every input row yields an output row, including duplicates and rows with a null
    path. Other columns are ignored, and empty input returns no rows.
    """
    if not rules or {"blob", "spans"} & set(path):
        raise ValueError(
            "there must be a rule, and no path column may be named blob or spans"
        )
    ledger.update(versions, path, rules)
    hashed = versions.select(*path, content_hash().alias("blob"))
    with_spans = skew_join(hashed, ledger.spans(rules), "blob", "left")
    return with_spans.select(
        *path, "blob", F.coalesce("spans", F.array()).alias("spans")
    )


def _rule_versions(rules: Sequence[SecretRule]) -> Column:
    return F.lit([rule.version for rule in rules])


def _scan_texts(texts: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Build one ledger entry per text. End offsets are a running sum of gap and match lengths."""
    blob_key = ["blob", "holder"]
    per_rule = F.array(*(_matches(rule) for rule in dict.fromkeys(rules)))
    matches = texts.select(
        *blob_key, "scanned", F.inline_outer(F.flatten(F.array_compact(per_rule)))
    )
    window = Window.partitionBy(*blob_key, "rule").orderBy("number")
    with_ends = matches.withColumn(
        "end", F.sum(F.col("gap") + F.col("length")).over(window)
    )
    finding = F.struct("rule", (F.col("end") - F.col("length")).alias("start"), "end")
    findings = F.collect_list(F.when(F.col("long_enough"), finding))
    return (
        with_ends.groupBy(*blob_key, "scanned")
        .agg(findings.alias("findings"))
        .drop("holder")
    )


def _matches(rule: SecretRule) -> Column:
    """Return the length of each match and of the gap before it.

    The result is null if the rule is not pending for the text or does not match.
    """
    pattern = F.lit(rule.pattern)
    parts = F.arrays_zip(
        F.split("text", pattern).alias("gap"),
        F.regexp_extract_all("text", pattern, 0).alias("match"),
        F.regexp_extract_all("text", pattern, rule.group).alias("value"),
    )
    lengths = F.transform(
        parts,
        lambda part, index: F.struct(
            F.lit(rule.version).alias("rule"),
            index.alias("number"),
            F.length(part["gap"]).alias("gap"),
            F.length(part["match"]).alias("length"),
            (F.length(part["value"]) >= rule.min_length).alias("long_enough"),
        ),
    )
    return F.when(
        F.array_contains("scanned", rule.version) & F.rlike("text", pattern), lengths
    )
