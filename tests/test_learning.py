from collections import Counter, defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from grantmill.learning.impact import predict_highly_cited
from grantmill.learning.mentions import match_inventor_mentions
from grantmill.learning.portfolios import cluster_assignees, recommend_assignee_classes
from grantmill.learning.text import classify_patent_text, classify_words
from grantmill.operators.rows import create_local_df
from grantmill.plans.sql import FACTS, normalize_number_sql
from tests.releases import records, write_tables
from tests.support import assert_same_rows, collect_rows, sql_rows

MAIN_CLASSES_SQL = f"""{FACTS}
SELECT patent_no, min(subsection_id) FROM one_patent
LEFT JOIN cpc_current ON patent_no = {normalize_number_sql("patent_id")} AND sequence = 0 GROUP BY patent_no"""

OUTCOMES_SQL = f"""{FACTS},
citers AS (
    SELECT {normalize_number_sql("citation_id")} AS cited, patent_no AS citing, grant_year AS citing_year
    FROM uspatentcitation JOIN one_patent ON patent_no = {normalize_number_sql("patent_id")})
SELECT patent_no, count(DISTINCT citing) FILTER (
    citing <> patent_no AND citing_year - grant_year BETWEEN 0 AND 5) >= 5
FROM one_patent LEFT JOIN citers ON cited = patent_no
WHERE grant_year BETWEEN 2010 AND 2014 GROUP BY patent_no"""

MENTIONS_SQL = f"""
SELECT {normalize_number_sql("patent_id")}, rawlocation_id, min(inventor_id) FROM rawinventor
WHERE patent_id IS NOT NULL AND rawlocation_id IS NOT NULL GROUP BY ALL"""

HOLDINGS_SQL = f"""{FACTS}
SELECT assignee_id, class, min(grant_year) FROM one_patent
JOIN owned USING (patent_no) JOIN in_group USING (patent_no)
WHERE grant_year IS NOT NULL GROUP BY ALL"""

SECTION_COUNTS_SQL = f"""{FACTS}
SELECT assignee_id, section_id, count(DISTINCT patent_no) FROM owned
JOIN cpc_current ON patent_no = {normalize_number_sql("patent_id")} WHERE section_id IS NOT NULL GROUP BY ALL"""


def test_text_classifier_predicts_held_out_patents(spark, on_every_release, sample_dir):
    def check(tables_dir):
        labels = dict(sql_rows(MAIN_CLASSES_SQL, tables_dir))
        train_labels = {
            n: c
            for n, c in labels.items()
            if c is not None and not n.endswith(("0", "5"))
        }
        rows = collect_rows(classify_patent_text(spark, tables_dir))
        assert_same_rows(
            [row[:2] for row in rows], labels.items() - train_labels.items()
        )
        assert {row[2] for row in rows} <= set(train_labels.values())
        if tables_dir == sample_dir:
            # The majority-class baseline has 6% accuracy.
            assert np.mean([pred == label for _, label, pred in rows if label]) > 0.7

    on_every_release(check)


def test_long_abstracts_are_not_truncated(spark, tmp_path):
    padding = "the " * 30_000
    tables = {
        "patent": records(
            "number type abstract",
            ("1", "utility", "the pump"),
            ("2", "utility", "the lens"),
            ("3", "utility", padding + "lens"),
            ("4", "utility", padding + "pump"),
        ),
        "cpc_current": records(
            "patent_id subsection_id sequence", ("1", "F", 0), ("2", "G", 0)
        ),
    }
    predictions_df = classify_patent_text(spark, write_tables(tmp_path, tables))
    assert_same_rows(collect_rows(predictions_df), [("3", None, "G"), ("4", None, "F")])


def test_rare_words_are_retained_in_large_vocabulary(spark):
    word = F.concat(F.lit("w"), "id")
    common_df = (
        spark.range(300_000)
        .groupBy(F.col("id") % 300)
        .agg(F.collect_list(word).alias("once"))
    )
    common_df = common_df.select(F.explode(F.lit(["A", "A", "B"])), "once")
    schema = "class string, words array<string>"
    train_df = create_local_df(spark, [("B", ["rare"])], schema).union(common_df)
    test_df = create_local_df(
        spark, [("first", ["rare"]), ("second", ["unknown"])], schema
    )
    predictions = collect_rows(classify_words(train_df, test_df))
    assert_same_rows(predictions, [("first", "B"), ("second", "A")])


def test_patents_without_text_default_to_majority_class(spark, tmp_path):
    tables = {
        "patent": records("number type", *[(number, "utility") for number in "1234"]),
        "cpc_current": records(
            "patent_id subsection_id sequence",
            ("1", "F", 0),
            ("2", "G", 0),
            ("3", "G", 0),
        ),
    }
    predictions_df = classify_patent_text(spark, write_tables(tmp_path, tables))
    assert collect_rows(predictions_df) == [("4", None, "G")]


def test_highly_cited_patents_score_higher(spark, on_every_release, sample_dir):
    def check(tables_dir):
        rows = collect_rows(predict_highly_cited(spark, tables_dir))
        assert_same_rows([row[:2] for row in rows], sql_rows(OUTCOMES_SQL, tables_dir))
        assert all(0 <= score <= 1 for _, _, score in rows)
        if tables_dir == sample_dir:
            positive_scores = np.array([score for _, label, score in rows if label])
            negative_scores = np.array([score for _, label, score in rows if not label])
            assert (positive_scores[:, None] > negative_scores).mean() > 0.65

    on_every_release(check)


def test_mentions_are_matched_to_known_inventors(
    spark, on_every_release, sample_dir, large_dir
):
    def check(tables_dir):
        mentions = set(sql_rows(MENTIONS_SQL, tables_dir))
        train_mentions = {
            m for m in mentions if m[2] is not None and not m[0].endswith("0")
        }
        known_ids = {label for _, _, label in train_mentions}
        rows = collect_rows(match_inventor_mentions(spark, tables_dir))
        assert_same_rows([row[:3] for row in rows], mentions - train_mentions)
        assert {row[3] for row in rows} <= known_ids | {None}
        if tables_dir in (sample_dir, large_dir):
            assert (
                np.mean(
                    [pred == label for *_, label, pred in rows if label in known_ids]
                )
                >= 0.94
            )
            unseen_inventor_preds = [
                pred for *_, label, pred in rows if label and label not in known_ids
            ]
            assert unseen_inventor_preds.count(None) > len(unseen_inventor_preds) / 2

    on_every_release(check)
    check(large_dir)


def test_disambiguates_inventors_by_context_without_label_leakage(spark, tmp_path):
    # The names, including the deliberate typo, are synthetic test data.
    tables = {
        "rawinventor": records(
            "patent_id rawlocation_id inventor_id name_first name_last",
            ("1", "oslo", "north", "Maren", "Lindqvist"),
            ("2", "oslo", "north", "Maren", "Lindqvist"),
            ("3", "rome", "south", "Maren", "Lindqvist"),
            ("10", "rome", "north", "MAREN", "Lindqvist "),
            ("20", "oslo", "south", "M.", "Lindqvist"),
            ("31", "rome", None, "Maren", "Lindvist"),
            ("40", "oslo", "other", "Maren", "Okafor"),
        ),
        "rawlocation": records(
            "id location_id city", ("oslo", "1", "Oslo"), ("rome", "2", "Rome")
        ),
    }
    matched_df = match_inventor_mentions(spark, write_tables(tmp_path, tables))
    predictions = dict(collect_rows(matched_df.select("patent_no", "predicted_id")))
    assert predictions == {"10": "south", "20": "north", "31": "south", "40": None}


def test_recommendations_outperform_popularity_baseline(
    spark, on_every_release, large_dir
):
    def check(tables_dir):
        train_classes = defaultdict(set)
        test_classes = defaultdict(set)
        recommended = defaultdict(dict)
        for assignee, code, first_year in sql_rows(HOLDINGS_SQL, tables_dir):
            (train_classes if first_year < 2012 else test_classes)[assignee].add(code)
        assignee_counts = Counter(
            code for codes in train_classes.values() for code in codes
        )
        popular_classes = sorted(
            assignee_counts, key=lambda code: (-assignee_counts[code], code)
        )
        for assignee, rank, code in collect_rows(
            recommend_assignee_classes(spark, tables_dir)
        ):
            recommended[assignee][code] = rank
        assert recommended.keys() <= train_classes.keys()

        hits = baseline_hits = 0
        for assignee, codes in train_classes.items():
            candidates = [code for code in popular_classes if code not in codes]
            assert recommended[assignee].keys() <= set(candidates)
            assert sorted(recommended[assignee].values()) == list(
                range(1, len(candidates[:5]) + 1)
            )
            hits += not test_classes[assignee].isdisjoint(recommended[assignee])
            baseline_hits += not test_classes[assignee].isdisjoint(candidates[:5])
        if tables_dir == large_dir:
            assert hits > 2 * baseline_hits > 0

    on_every_release(check)
    check(large_dir)


def test_clusters_are_compact_and_converged(spark, on_every_release):
    def check(tables_dir):
        counts = pd.DataFrame(
            sql_rows(SECTION_COUNTS_SQL, tables_dir), columns=["owner", "section", "n"]
        )
        count_matrix = counts.pivot(
            index="owner", columns="section", values="n"
        ).fillna(0)
        rows = sorted(collect_rows(cluster_assignees(spark, tables_dir)))
        assert [assignee for assignee, _ in rows] == list(count_matrix.index)
        if not rows:
            return
        profiles = count_matrix.div(count_matrix.sum(axis=1), axis=0).to_numpy()
        cluster_ids, assignments = np.unique(
            [cluster for _, cluster in rows], return_inverse=True
        )
        assert set(cluster_ids) <= set(range(8))
        centroids = np.array(
            [profiles[assignments == i].mean(axis=0) for i in range(len(cluster_ids))]
        )
        sq_distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
        assigned_sq_distances = sq_distances[np.arange(len(assignments)), assignments]
        assert (
            assigned_sq_distances <= sq_distances.min(axis=1) + 1e-12
        ).mean() >= 0.95
        assert (
            assigned_sq_distances.sum()
            <= 0.55 * ((profiles - profiles.mean(axis=0)) ** 2).sum()
        )

    on_every_release(check)


def test_fewer_profiles_than_clusters(spark, tmp_path):
    tables = {
        "patent_assignee": records(
            "patent_id assignee_id", ("1", "a"), ("1", "b"), ("2", "c")
        ),
        "cpc_current": records("patent_id section_id", ("1", "A"), ("2", "B")),
    }
    assignments = dict(
        collect_rows(cluster_assignees(spark, write_tables(tmp_path, tables)))
    )
    assert assignments["a"] == assignments["b"] != assignments["c"]
