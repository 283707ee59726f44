"""Density-based clustering of inventor locations per technology, ignoring political boundaries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantmill.graph.components import connected_components
from grantmill.operators.counting import count_by_key
from grantmill.operators.joins import skew_join
from grantmill.operators.nearby import find_pairs_within_distance
from grantmill.operators.rows import distinct_non_null, drop_nulls
from grantmill.plans import facts
from grantmill.plans.patents import normalize_patent_id
from grantmill.sources.release import Release
from grantmill.sources.staging import Scratch, stage

_HOTSPOT_KEY = ["class", "point"]


def invention_hotspots(
    spark: SparkSession,
    tables_dir: str,
    kilometres: float = 50,
    min_patents: int = 5,
    min_percent: float = 1,
) -> DataFrame:
    """Return each ``hotspot`` per subsection, with counts of distinct ``sites`` and ``patents``.

    A site is a location with valid coordinates, and a patent is assigned to all its inventors'
    sites. A site with a patent in the subsection is dense if the sites within ``kilometres`` have
    at least ``min_patents`` and ``min_percent`` of the subsection's geolocated patents. A hotspot
    is a connected component of dense sites within that distance, identified by its lowest site id.
    """
    release = Release(spark, tables_dir)
    with Scratch(spark, "hotspots") as scratch:
        sites = scratch.stage(_deduplicate_locations(release["place"]), "sites")
        points = sites.select("point", "latitude", "longitude").distinct()
        neighbours = scratch.stage(
            find_pairs_within_distance(points, kilometres).toDF("point", "other"),
            "near",
        )

        patent_sites = distinct_non_null(
            normalize_patent_id(release["patent_inventor"]), "patent_no", "location_id"
        )
        patent_sites = skew_join(
            patent_sites, sites.select("location_id", "point"), "location_id"
        )
        located_patents = skew_join(
            patent_sites, facts.subsections(release["cpc_current"]), "patent_no"
        )
        located_patents = scratch.stage(located_patents, "held")

        dense_points = _find_dense_points(
            located_patents, neighbours, min_patents, min_percent, scratch
        )
        dense_points = scratch.stage(
            dense_points.withColumn("node", F.monotonically_increasing_id()), "dense"
        )
        edges = skew_join(dense_points, neighbours, "point")
        edges = skew_join(
            edges, dense_points.toDF("class", "other", "neighbour"), ["class", "other"]
        )
        components = connected_components(
            dense_points.select("node"), edges.select("node", "neighbour")
        )
        hotspot_patents = skew_join(
            located_patents, dense_points.join(components, "node"), _HOTSPOT_KEY
        )
        hotspots = hotspot_patents.groupBy("class", "component").agg(
            F.min("location_id").alias("hotspot"),
            F.count_distinct("location_id").alias("sites"),
            F.count_distinct("patent_no").alias("patents"),
        )
        return stage(hotspots.drop("component"), "hotspots")


def _deduplicate_locations(locations: DataFrame) -> DataFrame:
    """Return one row per ``location_id``, keeping its lowest valid coordinates.

    ``point`` is the lowest ``location_id`` that shares those coordinates.
    """
    is_valid = F.col("latitude").between(-90, 90) & F.col("longitude").between(
        -180, 180
    )
    by_location = (
        drop_nulls(locations, "id")
        .filter(is_valid)
        .groupBy(F.col("id").alias("location_id"))
    )
    min_coords = F.min(F.struct("latitude", "longitude")).alias("lowest")
    sites = by_location.agg(min_coords).select("location_id", "lowest.*")
    points = sites.groupBy("latitude", "longitude").agg(
        F.min("location_id").alias("point")
    )
    return skew_join(sites, points, ["latitude", "longitude"])


def _find_dense_points(
    located_patents: DataFrame,
    neighbours: DataFrame,
    min_patents: int,
    min_percent: float,
    scratch: Scratch,
) -> DataFrame:
    """Return each ``class`` and ``point`` whose neighbourhood meets the distinct patent threshold.

    The distinct count is bounded below by the largest per-point count and above by the sum of the
    per-point counts. The exact count is only computed where these bounds are inconclusive.
    """
    class_totals = count_by_key(
        located_patents.select("class", "patent_no").distinct(), ["class"], "located"
    )
    point_patents = (
        located_patents.select(*_HOTSPOT_KEY, "patent_no")
        .distinct()
        .withColumnRenamed("point", "other")
    )
    counts = scratch.stage(
        count_by_key(point_patents, ["class", "other"], "patents"), "counts"
    )
    candidates = skew_join(
        counts.select("class", F.col("other").alias("point")), class_totals, "class"
    )
    threshold = F.greatest(
        F.lit(min_patents), F.col("located") * min_percent / 100
    ).alias("needed")
    neighbourhoods = skew_join(
        candidates.select(*_HOTSPOT_KEY, threshold), neighbours, "point"
    )
    bounds = skew_join(neighbourhoods, counts, ["class", "other"]).groupBy(
        *_HOTSPOT_KEY, "needed"
    )
    bounds = bounds.agg(F.max("patents").alias("least"), F.sum("patents").alias("most"))
    bounds = scratch.stage(bounds.filter("most >= needed"), "bounds")

    unresolved = skew_join(bounds.filter("least < needed"), neighbours, "point")
    exact_counts = skew_join(unresolved, point_patents, ["class", "other"]).groupBy(
        *_HOTSPOT_KEY, "needed"
    )
    exact_counts = exact_counts.agg(F.count_distinct("patent_no").alias("least"))
    return (
        bounds.drop("most")
        .unionByName(exact_counts)
        .filter("least >= needed")
        .select(*_HOTSPOT_KEY)
    )
