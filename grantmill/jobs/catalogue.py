"""Export the full patent catalogue, covering all patent types, for loading into other systems.

Each job overwrites ``folder`` and reads the written files back, so the caller sees exactly what a
downstream loader will. If ``folder`` is omitted, a new path in the shared staging folder is used.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantmill.sources.release import Release
from grantmill.sources.schemas import POSITION_COL
from grantmill.sources.staging import new_staging_path
from grantmill.sources.tsv import read_tsv, write_ordered_tsv, write_tsv


def export_patent_texts(
    spark: SparkSession, tables_dir: str, folder: str | None = None
) -> DataFrame:
    """Export all patent titles and full abstracts. Values round-trip, except ``''`` becomes null."""
    folder = folder or new_staging_path(spark, "patent_texts")
    patents = Release(spark, tables_dir)["patent"]
    texts = patents.select(POSITION_COL, "number", "date", "title", "abstract")
    write_tsv(texts, folder)
    return read_tsv(spark, folder, texts.schema, missing_words=())


def export_newest_first(
    spark: SparkSession,
    tables_dir: str,
    folder: str | None = None,
    files: int | None = None,
) -> DataFrame:
    """Export all patents by descending grant date, nulls last, breaking ties by source order.

    ``position`` is each record's row index when the files are read in name order. All values
    round-trip unchanged: ``''`` is quoted to distinguish it from null.
    """
    folder = folder or new_staging_path(spark, "newest_first")
    grants = Release(spark, tables_dir)["patent"].select(POSITION_COL, "number", "date")
    sort_order = [F.desc_nulls_last("date"), POSITION_COL]
    write_ordered_tsv(grants, folder, sort_order, files, quote_empty=True)
    return read_tsv(
        spark, folder, grants.schema, (), position="position", keep_quoted=True
    )
