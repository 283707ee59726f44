"""Technology classes of the Cooperative Patent Classification (CPC), and reports per class."""

from collections.abc import Mapping, Sequence
from enum import IntEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantmill.operators.counting import count_by_key
from grantmill.operators.joins import skew_join
from grantmill.operators.ranking import top_k_per_group
from grantmill.operators.rows import distinct_non_null, union_all, drop_nulls
from grantmill.plans.patents import normalize_patent_id
from grantmill.sources.release import extra_columns

TOP_K = 5


class Level(IntEnum):
    """A CPC hierarchy level, whose value is the length of its codes (B92, B92M)."""

    SUBSECTION = 3
    GROUP = 4

    @property
    def column(self) -> str:
        """The column of ``cpc_current`` that holds this level's code."""
        return f"{self.name.lower()}_id"

    @property
    def lookup(self) -> str:
        """The lookup table that maps this level's codes to integer ids."""
        return f"cpc{self.value}_id"


def class_triples(cpc_current: DataFrame) -> DataFrame:
    """Return distinct (patent number, subsection, group) combinations, keeping null codes."""
    return (
        normalize_patent_id(cpc_current)
        .select("patent_no", "subsection_id", "group_id")
        .distinct()
    )


def distinct_classes(assignments: DataFrame, code_col: str) -> DataFrame:
    """Return each patent number's distinct non-null codes in ``code_col``, as ``class``."""
    return distinct_non_null(assignments, "patent_no", F.col(code_col).alias("class"))


def listed_classes(
    assignments: DataFrame, lookup: DataFrame, level: Level
) -> DataFrame:
    """Return each patent number's classes with ``class_id``, dropping those not in the lookup."""
    class_ids = lookup.select(
        "class", F.col("id").alias("class_id"), *extra_columns(lookup)
    )
    return skew_join(distinct_classes(assignments, level.column), class_ids, "class")


def weighted_classes(
    patent_classes: DataFrame, patent_numbers: DataFrame, weight: Column
) -> DataFrame:
    """Return the classes of ``patent_numbers`` with the ``weight`` each link to the patent adds."""
    weights = patent_numbers.select("patent_no", weight.alias("weight"))
    # The lookup bounds the rows per patent number, so neither side can have a hot key.
    return patent_classes.filter(F.col("class_id").isNotNull()).join(
        weights, "patent_no"
    )


def join_class_links(
    class_weights: DataFrame, links: DataFrame, link_col: str
) -> DataFrame:
    """Return one row per patent number, class and ``link_col`` value, with its total ``weight``.

    Links are pre-aggregated, so a patent with very many links still produces few rows.
    """
    link_counts = skew_join(
        count_by_key(links, ["patent_no", link_col], "links"),
        class_weights,
        "patent_no",
    )
    return link_counts.withColumn("weight", F.col("weight") * F.col("links"))


def count_per_class(
    class_weights: DataFrame, links: DataFrame, link_col: str
) -> DataFrame:
    """Count patents per class and ``link_col`` value. A patent counts fully in all its classes."""
    per_class = join_class_links(class_weights, links, link_col).groupBy(
        "class_id", "class", link_col
    )
    return per_class.agg(F.sum("weight").alias("cnts"))


def class_lists(
    classes_by_level: Mapping[Level, DataFrame], patent_numbers: DataFrame
) -> DataFrame:
    """Add a ``classes`` array covering all levels to ``patent_numbers``.

    Patents without a class are dropped. The lookup tables bound the array's length.
    """
    all_levels = union_all(
        level_df.select(
            "patent_no", F.lit(level.value).alias("level"), "class_id", "class"
        )
        for level, level_df in classes_by_level.items()
    )
    class_array = F.collect_list(F.struct("level", "class_id", "class")).alias(
        "classes"
    )
    return (
        all_levels.groupBy("patent_no")
        .agg(class_array)
        .join(patent_numbers, "patent_no")
    )


def explode_classes(df: DataFrame) -> DataFrame:
    """Explode ``classes`` into one row per ``level``, ``class_id`` and ``class``."""
    return df.select("*", F.inline("classes")).drop("classes")


def filter_by_level(df: DataFrame, level: Level) -> DataFrame:
    return df.filter(F.col("level") == level.value).drop("level")


def count_per_level(
    class_arrays: DataFrame, weight: Column, links: DataFrame, link_col: str
) -> DataFrame:
    """Compute ``count_per_class`` for each ``level`` in ``class_lists``, shuffling links once."""
    weighted = class_arrays.select("patent_no", "classes", weight.alias("weight"))
    class_links = explode_classes(
        skew_join(drop_nulls(links, link_col), weighted, "patent_no")
    )
    groups = drop_nulls(class_links, "class_id").groupBy(
        "level", "class_id", "class", link_col
    )
    return groups.agg(F.sum("weight").alias("cnts"))


def add_party_labels(
    counts: DataFrame, parties: DataFrame, source_id_col: str, label_cols: Sequence[str]
) -> DataFrame:
    """Replace the source id with the party's key and names, after aggregation has reduced skew."""
    class_cols = counts.drop(source_id_col, "cnts").columns
    return skew_join(counts, parties, source_id_col).select(
        *class_cols, *label_cols, "cnts"
    )


def top_k_per_class(
    df: DataFrame, metric: str, tie_breakers: Sequence[str], rank_col: str | None = None
) -> DataFrame:
    """Return the top five rows per class id by ``metric``, then ``tie_breakers``, then code."""
    order_by = [F.desc(metric), *tie_breakers, "class"]
    return top_k_per_group(df, ["class_id"], order_by, TOP_K, rank_col)
