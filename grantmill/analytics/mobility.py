"""Inventor mobility between countries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantmill.functions.text import non_empty
from grantmill.operators.joins import skew_join
from grantmill.operators.ordering import with_global_index
from grantmill.operators.rows import drop_nulls
from grantmill.plans import facts
from grantmill.plans.patents import normalize_patent_id
from grantmill.sources.release import Release


def inventor_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count moves between countries, based on the locations on each inventor's consecutive patents.

    Rows get a global index and are self-joined to the next row. Unlike a window partitioned by
    inventor, this avoids skew by spreading even the most prolific inventor over many tasks.
    """
    release = Release(spark, tables_dir)
    locations = release["place"].filter(non_empty("country"))
    countries = locations.groupBy(F.col("id").alias("location_id")).agg(
        F.min("country").alias("country")
    )
    patents = facts.distinct_patents(release["patent"]).select(
        "patent_no", "grant_date", "pid"
    )
    links = drop_nulls(normalize_patent_id(release["patent_inventor"]))
    with_country = skew_join(links, countries, "location_id")
    history_cols = ["inventor_id", "grant_date", "pid"]
    with_grant_date = skew_join(with_country, drop_nulls(patents), "patent_no")
    history = with_grant_date.groupBy(*history_cols).agg(
        F.min("country").alias("country")
    )

    history = with_global_index(history, history_cols, "stop")
    origins = history.select(
        "inventor_id", "stop", F.col("country").alias("from_country")
    )
    destinations = history.select(
        "inventor_id",
        (F.col("stop") - 1).alias("stop"),
        F.col("country").alias("to_country"),
    )
    return (
        origins.join(destinations, ["stop", "inventor_id"])
        .filter(F.col("from_country") != F.col("to_country"))
        .groupBy("from_country", "to_country")
        .agg(
            F.count("*").alias("moves"),
            F.count_distinct("inventor_id").alias("inventors"),
        )
    )
