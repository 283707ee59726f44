"""Build all outputs of the research database as TSV files."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from grantmill.jobs.landing import land_release, require_complete_landing
from grantmill.operators.rows import create_local_df
from grantmill.plans.classes import Level
from grantmill.plans.database import OUTPUTS, Database
from grantmill.plans.exports import output_path
from grantmill.session import run_concurrently, unsorted_writes
from grantmill.sources.files import fingerprint
from grantmill.sources.parquet import write_partitioned
from grantmill.sources.receipts import read_manifest, write_manifest
from grantmill.sources.release import Release
from grantmill.sources.schemas import NULL_VALUES, columns
from grantmill.sources.staging import Scratch
from grantmill.sources.tsv import read_tsv, write_tsv


def build_outputs(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str,
    names: Sequence[str] = tuple(OUTPUTS),
    resume: bool = True,
) -> DataFrame:
    """Write the named outputs from landed tables, computing their shared steps once.

    With ``resume``, complete outputs whose input fingerprint still matches are skipped. If
    ``patn_citation`` is among them, its citation counts are reused instead of recomputed. Partial
    outputs and outputs from another release are always overwritten. Any extra landed columns are
    passed through to ``inventor``, ``patent_cpc3`` and ``patent_cpc4``.

    Returns ``output_name``, ``header``, ``row_count`` and ``reused`` for each output.
    """
    unknown = [name for name in names if name not in OUTPUTS]
    if unknown:
        raise ValueError(f"unknown outputs: {', '.join(unknown)}")
    require_complete_landing(spark, tables_dir)
    release = Release(spark, tables_dir, further_columns=True)
    input_fingerprint = fingerprint(spark, map(release.path, release))

    counts_folder = output_path(output_dir, "patn_citation")
    load_existing_counts = None
    if resume and read_manifest(spark, counts_folder, input_fingerprint):
        load_existing_counts = partial(_read_citation_counts, spark, counts_folder)

    with Scratch(spark, "build") as scratch, unsorted_writes(spark, len(Level)):
        database = Database(
            release, partial(_materialize_step, scratch), load_existing_counts
        )

        def build_output(name: str) -> tuple:
            folder = output_path(output_dir, name)
            metrics = (
                read_manifest(spark, folder, input_fingerprint) if resume else None
            )
            reused = metrics is not None
            if not reused:
                metrics = _write_with_metrics(database.output(name), folder)
                write_manifest(spark, folder, input_fingerprint, metrics)
            return name, ",".join(metrics["columns"]), metrics["rows"], reused

        summary_rows = run_concurrently(spark, build_output, dict.fromkeys(names))
    schema = "output_name string, header string, row_count long, reused boolean"
    return create_local_df(spark, summary_rows, schema)


def rebuild_release(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    missing_words: Sequence[str] = NULL_VALUES,
    further_columns: bool = False,
    names: Sequence[str] = tuple(OUTPUTS),
) -> DataFrame:
    """Build outputs (all by default) in ``output_dir`` from the release files in ``input_dir``.

    All files are landed first, so an invalid release fails before any output is overwritten. The
    landed tables are temporary; to keep them, or to be able to resume, call ``land_release`` and
    ``build_outputs``. Returns ``output_name``, ``header`` and ``row_count`` for each output.
    """
    with Scratch(spark, "rebuild") as scratch:
        tables_dir = scratch.new_path("tables")
        landing_options = {"required_only": True, "further_columns": further_columns}
        land_release(spark, input_dir, tables_dir, missing_words, **landing_options)
        return build_outputs(spark, tables_dir, output_dir, names, resume=False).drop(
            "reused"
        )


def _read_citation_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Read back ``patn_citation``. Null keys are never counted, so an empty key means ``''``."""
    counts = read_tsv(
        spark, folder, columns("patent_no counts", longs="counts"), missing_words=()
    )
    return counts.fillna({"patent_no": ""})


def _materialize_step(scratch: Scratch, rows: DataFrame, label: str) -> DataFrame:
    """Materialize a shared step. Partition by CPC level if present, as each output reads only one."""
    if "level" in rows.columns:
        return write_partitioned(rows, scratch.new_path(label), "level")
    return scratch.stage(rows, label)


def _write_with_metrics(rows: DataFrame, folder: str) -> dict:
    observation = Observation()
    write_tsv(rows.observe(observation, F.count("*").alias("rows")), folder)
    return {"columns": rows.columns, "rows": observation.get["rows"]}
