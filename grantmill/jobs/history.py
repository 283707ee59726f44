"""Maintain an SCD Type 2 history of patents across releases for point-in-time queries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantmill.sources.keyed_table import KeyedTable
from grantmill.sources.staging import Scratch

_SCHEMA = """
    patent_no string, valid_from int, valid_to int, grant_date string, title string,
    ended_by string"""


def record_release(patents: DataFrame, release: int, folder: str) -> DataFrame:
    """Add a release to the history stored in ``folder``, and return the history.

    ``patents`` has one row per ``patent_no``, with ``grant_date`` and ``title``. The history has
    one row per patent version, covering the consecutive releases in which those values were
    unchanged. A version is valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive), and
    ``ended_by`` records whether the patent was then ``corrected`` or ``withdrawn``. Only changed
    patents are written, in one atomic upsert.

    Release numbers must increase. Recording the latest release again is a no-op.
    """
    table = KeyedTable(patents.sparkSession, folder, _SCHEMA, ["patent_no"])
    if table.has_batch(release + 1):
        raise ValueError(f"the history is already at release {table.last_batch()}")
    if not table.has_batch(release):
        with Scratch(patents.sparkSession, "history") as scratch:
            changes = scratch.stage(
                _changes(as_of(table.read(), release), patents), "changes"
            )
            table.upsert(
                _build_history_rows(table.read_keys_of(changes), changes, release),
                release,
            )
    return table.read()


def as_of(history: DataFrame, release: int) -> DataFrame:
    """Return a snapshot of the patents as of ``release``."""
    not_expired = F.isnull("valid_to") | (F.col("valid_to") > release)
    snapshot = history.filter((F.col("valid_from") <= release) & not_expired)
    return snapshot.select("patent_no", "grant_date", "title")


def _changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the patents that differ between snapshots, with ``new`` values (null if deleted)."""
    values = F.struct("grant_date", "title")
    joined = before.select("patent_no", values.alias("old")).join(
        after.select("patent_no", values.alias("new")), "patent_no", "full"
    )
    return joined.filter(~F.col("old").eqNullSafe(F.col("new"))).drop("old")


def _build_history_rows(
    existing: DataFrame, changes: DataFrame, release: int
) -> DataFrame:
    """Return the changed patents' full history, closing open versions and adding new ones."""
    reason = F.when(F.isnull("new"), "withdrawn").otherwise("corrected").alias("reason")
    closed_versions = existing.join(
        changes.select("patent_no", reason), "patent_no"
    ).withColumns(
        {
            "valid_to": F.coalesce("valid_to", F.lit(release)),
            "ended_by": F.coalesce("ended_by", "reason"),
        }
    )
    new_versions = changes.filter(F.isnotnull("new")).select("patent_no", "new.*")
    new_versions = new_versions.withColumn("valid_from", F.lit(release))
    return closed_versions.drop("reason").unionByName(
        new_versions, allowMissingColumns=True
    )
