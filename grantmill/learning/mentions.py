"""Entity resolution: link raw inventor names on patents to known inventors."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grantmill.functions.numbers import to_millionths
from grantmill.functions.text import normalize_name
from grantmill.operators.counting import count_by_key
from grantmill.operators.joins import skew_join
from grantmill.operators.ranking import top_k_per_group
from grantmill.operators.rows import drop_nulls
from grantmill.plans.patents import normalize_patent_id
from grantmill.sources.release import Release
from grantmill.sources.staging import stage

MENTION_KEY = ["patent_no", "rawlocation_id"]

_BLOCKING_KEY_FIELDS = [
    name + context
    for name in (["first", "last"], ["last"], ["first"])
    for context in ([], ["place"], ["owner"], ["colleague"])
]

# Maximum Levenshtein distance between two spellings of the same name.
_MAX_EDIT_DISTANCE = 2


def match_inventor_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the inventor for each unlabelled mention, or null if no known inventor matches.

    A blocking key is all or part of the name, optionally combined with the location, an assignee or
    a co-inventor. Each key votes for its most frequent inventor in the training set, weighted by
    the reliability of that key type. This avoids pairwise comparison of mentions, so common names
    cost no more than rare ones.

    Labelled mentions whose patent number ends in 0 are held out from training and also predicted,
    so comparing ``actual_id`` with ``predicted_id`` estimates the accuracy of the rest.
    """
    release = Release(spark, tables_dir)
    mentions = stage(_build_mentions(release), "mentions")
    is_train = F.col("actual_id").isNotNull() & ~F.col("patent_no").endswith("0")
    train_df = mentions.filter(is_train)
    scoring_df = mentions.filter(~is_train)

    rules = _learn_rules(_build_blocking_keys(train_df))
    votes = skew_join(
        _build_blocking_keys(scoring_df.drop("actual_id")), rules, ["clue", "kind"]
    )
    candidates = votes.groupBy(*MENTION_KEY, "first", "last", "predicted_id").sum(
        "vote"
    )
    compatible = skew_join(
        candidates, _get_most_common_names(train_df), "predicted_id"
    ).filter(
        _names_compatible("first", "usual_first")
        & _names_compatible("last", "usual_last")
    )
    best_matches = top_k_per_group(
        compatible, MENTION_KEY, [F.desc("sum(vote)"), "predicted_id"], 1
    )
    predictions = best_matches.select(*MENTION_KEY, "predicted_id")
    return scoring_df.select(*MENTION_KEY, "actual_id").join(
        predictions, MENTION_KEY, "left"
    )


def _build_mentions(release: Release) -> DataFrame:
    """Build one row per mention with its label, name, location, ``owner`` and ``colleague``.

    The last two are chosen alphabetically, so a recurring team always gets the same values.
    """
    raw_inventors = normalize_patent_id(release["rawinventor"]).withColumns(
        {"first": normalize_name("name_first"), "last": normalize_name("name_last")}
    )
    name = F.max(F.struct("last", "first")).alias("name")
    mentions = (
        drop_nulls(raw_inventors, *MENTION_KEY)
        .groupBy(*MENTION_KEY)
        .agg(F.min("inventor_id").alias("actual_id"), name)
        .select(*MENTION_KEY, "actual_id", "name.*")
    )
    raw_locations = release["rawlocation"].groupBy(F.col("id").alias("rawlocation_id"))
    locations = raw_locations.agg(F.min("location_id").alias("place"))
    teams = raw_inventors.groupBy("patent_no").agg(
        F.min("last").alias("lowest"), F.max("last").alias("highest")
    )
    assignees = normalize_patent_id(release["patent_assignee"]).groupBy("patent_no")
    patents = teams.join(
        assignees.agg(F.min("assignee_id").alias("owner")), "patent_no", "left"
    )

    enriched = skew_join(
        skew_join(mentions, locations, "rawlocation_id", "left"), patents, "patent_no"
    )
    coinventor = F.coalesce(F.nullif("lowest", "last"), F.nullif("highest", "last"))
    return enriched.select(
        *mentions.columns, "place", "owner", coinventor.alias("colleague")
    )


def _build_blocking_keys(mentions: DataFrame) -> DataFrame:
    """Explode mentions into one hashed key (``clue``) per key ``kind`` with no null fields."""
    hashes = [
        F.when(F.concat(*fields).isNotNull(), F.xxhash64(*fields))
        for fields in _BLOCKING_KEY_FIELDS
    ]
    blocking_keys = mentions.select(
        "*", F.posexplode(F.array(*hashes)).alias("kind", "clue")
    )
    return drop_nulls(blocking_keys, "clue")


def _learn_rules(blocking_keys: DataFrame) -> DataFrame:
    """Return the predicted inventor and ``vote`` weight for each blocking key.

    A key type's weight grows with the probability that two mentions sharing a key of that type
    refer to the same inventor.
    """
    frequency, total = F.col("seen"), F.col("total")
    key_stats = (
        count_by_key(blocking_keys, ["clue", "kind", "actual_id"], "seen")
        .groupBy("clue", "kind")
        .agg(
            F.max(F.struct("seen", "actual_id")).alias("leader"),
            F.sum(frequency).alias("total"),
            F.sum(frequency * (frequency - 1.0)).alias("agreeing_pairs"),
        )
    )
    key_stats = stage(key_stats, "clues")
    expected_matches = F.sum(F.col("agreeing_pairs") / (total - 1))
    error_rate = (F.sum(total) - expected_matches + 1) / (F.sum(total) + 2)
    weights = (
        key_stats.filter(total > 1)
        .groupBy("kind")
        .agg((-F.log2(error_rate)).alias("weight"))
    )
    vote = F.coalesce("weight", F.lit(1.0)) * F.col("leader.seen") / (total + 0.5)
    # Safe to broadcast: there are only 12 key types.
    weighted = key_stats.join(F.broadcast(weights), "kind", "left")
    rules = weighted.select("clue", "kind", "leader.actual_id", to_millionths(vote))
    return rules.toDF("clue", "kind", "predicted_id", "vote")


def _get_most_common_names(train_df: DataFrame) -> DataFrame:
    name_counts = train_df.groupBy("actual_id", "first", "last").count()
    sort_order = [
        F.desc("count"),
        F.length(F.concat("first", "last")).desc(),
        "first",
        "last",
    ]
    most_common = top_k_per_group(name_counts, ["actual_id"], sort_order, 1)
    return most_common.drop("count").toDF("predicted_id", "usual_first", "usual_last")


def _names_compatible(left_col: str, right_col: str) -> Column:
    """Check if either name is null, a prefix of the other, or within the maximum edit distance."""
    x, y = F.col(left_col), F.col(right_col)
    is_similar = (
        x.startswith(y)
        | y.startswith(x)
        | (F.levenshtein(x, y, _MAX_EDIT_DISTANCE) >= 0)
    )
    return F.coalesce(is_similar, F.lit(True))
