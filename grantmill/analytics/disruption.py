"""Disruption (CD) index, which measures whether a patent displaces or reinforces its prior art.

See Funk and Owen-Smith, "A dynamic network measure of technological change" (2017).
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantmill.functions.numbers import matches_none
from grantmill.operators.counting import count_by_key
from grantmill.operators.joins import skew_join
from grantmill.operators.partners import count_later_partners
from grantmill.plans import facts
from grantmill.sources.release import Release
from grantmill.sources.staging import Scratch, stage


def patent_disruption(
    spark: SparkSession, tables_dir: str, years: int = 5
) -> DataFrame:
    """Compute each patent's disruption index (-1 to 1) from citations in the following ``years``.

    Later patents are counted as ``cite_patent_only``, ``cite_both`` or ``cite_references_only``.
    ``disruption`` is ``cite_patent_only - cite_both`` divided by the sum of all three counts, or
    null if that sum is zero.
    """
    release = Release(spark, tables_dir)
    with Scratch(spark, "disruption") as scratch:
        patents = facts.dated_patents(release["patent"]).filter(
            matches_none("patent_no")
        )
        patents = scratch.stage(patents.select("patent_no", "grant_year"), "patents")
        edges = facts.citation_edges(release["uspatentcitation"]).toDF(
            "patent_no", "cited"
        )
        edges = scratch.stage(skew_join(edges, patents, "patent_no"), "edges")
        coupled = count_later_partners(
            edges.select("cited", "patent_no", "grant_year"), years
        )
        counts = patents.join(coupled.toDF("patent_no", "sharing"), "patent_no", "left")
        counts = counts.join(
            _count_forward_citations(patents, edges, years, scratch),
            "patent_no",
            "left",
        )

        citing, citing_both, coupled = map(F.zeroifnull, ("citing", "both", "sharing"))
        scores = counts.select(
            "patent_no",
            (citing - citing_both).alias("cite_patent_only"),
            citing_both.alias("cite_both"),
            (coupled - citing_both).alias("cite_references_only"),
            F.try_divide(
                citing - 2 * citing_both, citing + coupled - citing_both
            ).alias("disruption"),
        )
        return stage(scores, "disruption")


def _count_forward_citations(
    patents: DataFrame, edges: DataFrame, years: int, scratch: Scratch
) -> DataFrame:
    """Count each patent's forward citations within ``years``.

    ``citing`` counts all citing patents, and ``both`` those that also cite one of its references.
    To limit join fan-out, the shorter reference list of each pair is looked up in the longer one.
    """
    ref_counts = count_by_key(edges, ["patent_no"], "length")
    sort_key = F.struct(F.zeroifnull("length").alias("length"), "patent_no")
    nodes = patents.join(ref_counts, "patent_no", "left").select(
        *patents.columns, sort_key
    )
    pairs = skew_join(edges, nodes.toDF("cited", "cited_year", "earlier"), "cited")
    pairs = pairs.filter((F.col("grant_year") - F.col("cited_year")).between(1, years))
    pairs = skew_join(
        pairs, nodes.drop("grant_year").toDF("patent_no", "later"), "patent_no"
    )
    shorter, longer = (
        func("earlier", "later")["patent_no"] for func in (F.least, F.greatest)
    )
    pairs = pairs.select(shorter, longer, F.col("earlier") < F.col("later"))
    pairs = scratch.stage(pairs.toDF("shorter", "longer", "cites_shorter"), "pairs")

    refs = edges.select("patent_no", "cited")
    candidates = skew_join(pairs, refs.toDF("shorter", "cited"), "shorter")
    shared_refs = skew_join(
        candidates, refs.toDF("longer", "cited"), ["longer", "cited"], "semi"
    )
    focal_patent = F.when(F.col("cites_shorter"), F.col("shorter")).otherwise(
        F.col("longer")
    )
    citing_counts, both_counts = (
        count_by_key(
            df.select(focal_patent.alias("patent_no")), ["patent_no"], count_col
        )
        for count_col, df in (
            ("citing", pairs),
            ("both", shared_refs.drop("cited").distinct()),
        )
    )
    return citing_counts.join(both_counts, "patent_no", "left")
