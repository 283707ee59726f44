"""Upsert the master table and map surrogate keys from one release to the next."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantmill.functions.numbers import patent_number
from grantmill.operators.joins import skew_join
from grantmill.operators.rows import union_all
from grantmill.plans.patents import CITATIONS_COL, UTILITY_TYPE
from grantmill.sources.keyed_table import KeyedTable
from grantmill.sources.parquet import write_table
from grantmill.sources.schemas import POSITION_COL
from grantmill.sources.staging import Scratch

_MASTER_SCHEMA = """
    pid long, patent_no string, grant_date string, title string, app_date string,
    patent_forward_citations long, change string"""


def upsert_master(master: DataFrame, folder: str) -> DataFrame:
    """Upsert a release's master table into the one stored in ``folder``, and return the result.

    Only new or changed patents are written, so the upsert is idempotent. ``change`` describes the
    last write to each patent: ``inserted`` for a new patent, ``updated`` for a changed citation
    count, otherwise ``unchanged`` (corrections to other columns are still stored). Patents missing
    from the release are retained.

    The merge key is ``pid``, so a release in which a stored key has shifted is rejected. Load such
    a release into a new folder, and migrate references with ``write_key_crosswalk``.
    """
    table = KeyedTable(master.sparkSession, folder, _MASTER_SCHEMA, ["pid"])
    if table.exists():
        with Scratch(master.sparkSession, "merge") as scratch:
            incoming = scratch.stage(master, "master")
            _validate_key_stability(table.read(), incoming)
            table.upsert(
                skew_join(
                    incoming, _find_changed_patents(table.read(), incoming), "pid"
                )
            )
    else:
        table.upsert(master.withColumn("change", F.lit("unchanged")))
    return table.read()


def write_key_crosswalk(
    old_patents: DataFrame, new_patents: DataFrame, path: str
) -> DataFrame:
    """Write and return the table that maps each current utility patent to its previous ``pid``.

    Keys are file positions, so they shift whenever a release inserts a record before the end.
    """
    joined = _get_first_key_per_patent(new_patents, "new_pid").join(
        _get_first_key_per_patent(old_patents, "old_pid"), "patent_no", "left"
    )
    change = (
        F.when(F.col("old_pid").isNull(), "added")
        .when(F.col("old_pid") == F.col("new_pid"), "same")
        .otherwise("moved")
    )
    return write_table(
        joined.select("patent_no", "old_pid", "new_pid", change.alias("change")), path
    )


def _validate_key_stability(existing: DataFrame, incoming: DataFrame) -> None:
    """Raise if ``incoming`` drops an existing (pid, patent_no) pair but still uses either value."""
    pairs = incoming.select("pid", "patent_no").distinct()
    missing = (
        existing.select("pid", "patent_no")
        .distinct()
        .join(pairs, pairs.columns, "left_anti")
    )
    conflicts = [
        skew_join(missing, pairs.select(name).distinct(), name)
        for name in pairs.columns
    ]
    conflict = union_all(conflicts).orderBy("pid").first()
    if conflict:
        raise ValueError(
            f"keys have shifted: patent {conflict.patent_no} had pid {conflict.pid}"
        )


def _find_changed_patents(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the incoming pids whose rows differ from the existing ones, compared as multisets."""
    columns = incoming.columns
    before = existing.select(*columns).withColumn("is_stored", F.lit(True))
    combined = before.union(incoming.withColumn("is_stored", F.lit(False)))
    row_counts = combined.groupBy(*columns).agg(
        F.count_if("is_stored").alias("before"),
        F.count_if(~F.col("is_stored")).alias("after"),
    )
    change = (
        F.when(F.sum("before") == 0, "inserted")
        .when(F.min(CITATIONS_COL) < F.max(CITATIONS_COL), "updated")
        .otherwise("unchanged")
    )
    per_patent = row_counts.groupBy("pid").agg(
        change.alias("change"),
        (F.bool_or(F.col("before") != F.col("after")) & (F.sum("after") > 0)).alias(
            "differs"
        ),
    )
    return per_patent.filter("differs").select("pid", "change")


def _get_first_key_per_patent(patents: DataFrame, key_alias: str) -> DataFrame:
    utility_patents = patents.filter(
        (F.col("type") == UTILITY_TYPE) & F.col("number").isNotNull()
    )
    by_number = utility_patents.groupBy(patent_number("number").alias("patent_no"))
    return by_number.agg(F.min(POSITION_COL).alias(key_alias))
