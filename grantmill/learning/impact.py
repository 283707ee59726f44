"""Predict at grant time which patents will soon be highly cited."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grantmill.functions.numbers import as_count, patent_number
from grantmill.operators.counting import count_by_key
from grantmill.operators.joins import skew_join
from grantmill.operators.rows import distinct_non_null
from grantmill.plans import facts
from grantmill.plans.patents import normalize_patent_id
from grantmill.sources.release import Release
from grantmill.sources.staging import stage

# A patent is highly cited if at least this many patents cite it within this many years of grant.
MIN_CITING_PATENTS = 5
HORIZON_YEARS = 5

_COUNT_FEATURES = ("claims", "text_length", "cites", "inventors", "groups")
_FEATURES = (*_COUNT_FEATURES, "claims_unknown", "class_rate")

# Pseudo-count added to each class to smooth the rates of small classes towards the base rate.
_SHRINKAGE = 20


def predict_highly_cited(
    spark: SparkSession,
    tables_dir: str,
    train_until: int = 2004,
    score_years: tuple[int, int] = (2010, 2014),
) -> DataFrame:
    """Score patents granted in ``score_years`` using logistic regression on grant-time features.

    The model is trained on patents granted up to ``train_until``, whose five-year outcome was known
    before the scoring period began. ``highly_cited`` is the true label for evaluating ``score``.
    """
    examples = stage(_build_examples(Release(spark, tables_dir)), "examples")
    is_train = F.col("grant_year") <= train_until
    total, positives = (
        examples.filter(is_train).agg(F.count("*"), F.count_if("highly_cited")).first()
    )
    base_rate = (positives + 1) / (total + 2)
    examples = _with_class_rate(examples, is_train, base_rate)
    score = (
        _fit_probability_column(examples.filter(is_train))
        if 0 < positives < total
        else F.lit(base_rate)
    )
    scoring_df = examples.filter(F.col("grant_year").between(*score_years))
    return scoring_df.select("patent_no", "highly_cited", score.alias("score"))


def _build_examples(release: Release) -> DataFrame:
    """Build the label and features for each dated patent. No feature uses its forward citations."""
    cited = patent_number("citation_id").alias("cited")
    citations = distinct_non_null(
        normalize_patent_id(release["uspatentcitation"]), "patent_no", cited
    )
    citations = citations.filter(F.col("patent_no") != F.col("cited"))
    claims = F.when(F.col("num_claims") >= 0, F.col("num_claims").try_cast("int"))
    patents = facts.dated_patents(release["patent"]).select(
        "patent_no",
        "grant_year",
        claims.alias("claims"),
        claims.isNull().cast("double").alias("claims_unknown"),
        F.length(F.concat_ws(" ", "title", "abstract")).alias("text_length"),
    )
    examples = patents = stage(patents, "patents")
    for per_patent in (
        count_by_key(citations, ["patent_no"], "cites"),
        count_by_key(
            facts.patent_inventors(release["patent_inventor"]),
            ["patent_no"],
            "inventors",
        ),
        count_by_key(facts.groups(release["cpc_current"]), ["patent_no"], "groups"),
        facts.main_subsections(release["cpc_current"]),
        _count_early_citations(citations, patents.select("patent_no", "grant_year")),
    ):
        examples = examples.join(per_patent, "patent_no", "left")
    return examples.select(
        "patent_no",
        "grant_year",
        (as_count("early") >= MIN_CITING_PATENTS).alias("highly_cited"),
        *[F.log1p(as_count(feature)).alias(feature) for feature in _COUNT_FEATURES],
        "claims_unknown",
        "class",
    )


def _count_early_citations(citations: DataFrame, grant_years: DataFrame) -> DataFrame:
    """Count citing patents within the horizon, pre-aggregating by year to reduce skew."""
    dated_citations = skew_join(citations, grant_years, "patent_no")
    yearly_counts = count_by_key(dated_citations, ["cited", "grant_year"], "citers")
    received = yearly_counts.toDF("patent_no", "citing_year", "citers").join(
        grant_years, "patent_no"
    )
    early = received.filter(
        (F.col("citing_year") - F.col("grant_year")).between(0, HORIZON_YEARS)
    )
    return early.groupBy("patent_no").agg(F.sum("citers").alias("early"))


def _with_class_rate(
    examples: DataFrame, is_train: Column, base_rate: float
) -> DataFrame:
    """Add ``class_rate``, a smoothed leave-one-out target encoding of the main subsection."""
    per_class = examples.filter(is_train).groupBy("class")
    class_counts = per_class.agg(
        F.count("*").alias("peers"), F.count_if("highly_cited").alias("hits")
    )
    total = F.col("peers") - is_train.cast("int")
    positives = F.col("hits") - (is_train & F.col("highly_cited")).cast("int")
    rate = F.coalesce(
        (positives + _SHRINKAGE * base_rate) / (total + _SHRINKAGE), F.lit(base_rate)
    )
    return skew_join(examples, class_counts, "class", "left").withColumn(
        "class_rate", rate
    )


def _fit_probability_column(train_df: DataFrame) -> Column:
    """Fit the model and return its probability as a column expression over the features."""
    labelled = train_df.select(
        array_to_vector(F.array(*_FEATURES)).alias("features"),
        F.col("highly_cited").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=0.001, tol=1e-4).fit(labelled)
    terms = [
        F.col(name) * float(weight)
        for name, weight in zip(_FEATURES, model.coefficients)
    ]
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
