from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from grantmill.jobs.history import as_of, record_release
from grantmill.jobs.succession import upsert_master, write_key_crosswalk
from grantmill.operators.rows import create_local_df
from grantmill.sources import keyed_table
from grantmill.sources.buckets import BucketedLookup
from grantmill.sources.files import hadoop_path
from grantmill.sources.keyed_table import KeyedTable
from grantmill.sources.staging import Scratch, run_folder, stage
from tests.support import assert_same_rows, file_mtimes, initial_plan, collect_rows

SCHEMA = "key string, value long"
MASTER_SCHEMA = """pid long, patent_no string, grant_date string, title string, app_date string,
    patent_forward_citations long"""


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])


def test_upsert_replaces_all_rows_per_key_with_bounded_storage(spark, table, tmp_path):
    assert not table.exists() and table.read().count() == 0
    expected = {}
    for step in range(10):
        changes = {
            f"new{step}": [step],
            "busy": [step] * (step % 3 + 1),
            f"k{step % 2}": [step],
        }
        rows = [(key, value) for key, values in changes.items() for value in values]
        table.upsert(create_local_df(spark, rows, SCHEMA), batch_id=step)
        expected |= changes
        expected_rows = [
            (key, value) for key, values in expected.items() for value in values
        ]
        assert_same_rows(collect_rows(table.read()), expected_rows)
    assert table.has_batch(9) and not table.has_batch(10)
    assert max(len(list(bucket.iterdir())) for bucket in tmp_path.glob("*=*")) <= 2


def test_single_key_batch_reads_and_rewrites_only_its_bucket(spark, table, tmp_path):
    table.upsert(
        spark.range(200_000)
        .select(F.col("id").cast("string"), "id")
        .toDF("key", "value")
    )
    mtimes_before = {
        bucket.name: file_mtimes(bucket) for bucket in tmp_path.glob("*=*")
    }
    for step in range(5):
        batch_df = create_local_df(spark, [("7", -step)], SCHEMA)
        table.upsert(batch_df)
        stored_df = table.read_keys_of(batch_df)
        assert collect_rows(stored_df) == [("7", -step)]
        (scanned_bucket,) = {file.split("/")[-3] for file in stored_df.inputFiles()}
    changed = [
        name
        for name, mtimes in mtimes_before.items()
        if file_mtimes(tmp_path / name) != mtimes
    ]
    assert len(mtimes_before) >= 8 and changed == [scanned_bucket]
    assert table.read().count() == 200_000


def test_read_returns_shuffle_free_snapshot_that_survives_next_upsert(spark, table):
    table.upsert(create_local_df(spark, [("a", 1), ("b", 1)], SCHEMA))
    table.upsert(create_local_df(spark, [("a", 2)], SCHEMA))
    snapshot_df = table.read()
    assert "Exchange" not in initial_plan(snapshot_df)
    table.upsert(create_local_df(spark, [("a", 3), ("b", 3)], SCHEMA))
    table.upsert(create_local_df(spark, [], SCHEMA), batch_id=4)
    assert_same_rows(collect_rows(snapshot_df), [("a", 2), ("b", 1)])
    assert_same_rows(collect_rows(table.read()), [("a", 3), ("b", 3)])
    assert table.has_batch(4)


def test_truncated_commit_marker_falls_back_to_previous_commit(spark, table, tmp_path):
    for value in range(3):
        table.upsert(create_local_df(spark, [("a", value)], SCHEMA), batch_id=value)
    file_system, marker = hadoop_path(spark, f"{tmp_path}/_COMMIT-0.json")
    file_system.create(marker).close()
    assert collect_rows(table.read()) == [("a", 1)] and not table.has_batch(2)


def test_lookup_prunes_buckets_by_key(spark, tmp_path):
    lookup = BucketedLookup(spark.range(8000), "id", str(tmp_path / "lookup"))
    rows = collect_rows(lookup.around(spark.range(5, 6)))
    assert (5,) in rows and len(rows) < 1500
    assert collect_rows(lookup.around(spark.range(0))) == []


def test_interrupted_upsert_leaves_table_unchanged(spark, table, monkeypatch):
    table.upsert(create_local_df(spark, [("a", 1)], SCHEMA))
    failing_df = spark.range(9, numPartitions=3).select(
        F.lit("a").alias("key"),
        F.when(F.col("id") < 8, F.col("id"))
        .otherwise(F.raise_error("power cut"))
        .alias("value"),
    )
    with pytest.raises(Exception, match="power cut"):
        table.upsert(failing_df)
    assert collect_rows(table.read()) == [("a", 1)]

    with monkeypatch.context() as patch:
        patch.setattr(keyed_table, "write_json", lambda *args: None)
        table.upsert(create_local_df(spark, [("b", 2)], SCHEMA))
    assert collect_rows(table.read()) == [("a", 1)]

    table.upsert(create_local_df(spark, [("c", 3)], SCHEMA))
    assert_same_rows(collect_rows(table.read()), [("a", 1), ("c", 3)])


def test_upsert_master_merges_release_idempotently(spark, tmp_path):
    def row(pid, citations=0, title="t"):
        return (pid, str(pid), "2001-01-02", title, "1999-01-01", citations)

    previous = [row(1), row(1), row(2), row(3), row(4), row(5)]
    current = [
        row(1),
        row(1),
        row(2, citations=7),
        row(3, title="fixed"),
        row(4),
        row(4),
        row(6),
    ]
    change_types = {
        1: "unchanged",
        2: "updated",
        3: "unchanged",
        4: "unchanged",
        6: "inserted",
    }
    expected = [(*values, change_types[values[0]]) for values in current] + [
        (*row(5), "unchanged")
    ]

    upsert_master(create_local_df(spark, previous, MASTER_SCHEMA), str(tmp_path))
    for _ in range(2):
        merged_df = upsert_master(
            create_local_df(spark, current, MASTER_SCHEMA), str(tmp_path)
        )
        assert_same_rows(collect_rows(merged_df), expected)


@pytest.mark.parametrize("keys", [{0: "100", 2: "200"}, {0: "100", 1: "150"}])
def test_upsert_master_rejects_reassigned_surrogate_keys(spark, tmp_path, keys):
    def create_master_df(numbers_by_pid):
        return create_local_df(
            spark,
            [(*pair, "0", "t", "0", 0) for pair in numbers_by_pid.items()],
            MASTER_SCHEMA,
        )

    upsert_master(create_master_df({0: "100", 1: "200"}), str(tmp_path))
    mtimes_before = file_mtimes(tmp_path)
    with pytest.raises(ValueError, match="patent 200 had pid 1"):
        upsert_master(create_master_df(keys), str(tmp_path))
    assert file_mtimes(tmp_path) == mtimes_before


def test_history_tracks_corrections_withdrawals_and_reinstatements(spark, tmp_path):
    releases = {
        1: [("a", "2001", "same"), ("b", "2001", None), ("c", None, None)],
        2: [("a", "2001", "same"), ("b", "2001", "fixed")],
        5: [
            ("a", "2001", "same"),
            ("b", "2001", None),
            ("c", None, None),
            ("d", "2005", "new"),
        ],
    }

    def apply_release(release):
        schema = "patent_no string, grant_date string, title string"
        return record_release(
            create_local_df(spark, releases[release], schema), release, str(tmp_path)
        )

    for release in releases:
        apply_release(release)
    mtimes_before = file_mtimes(tmp_path)
    history_df = apply_release(5)
    assert file_mtimes(tmp_path) == mtimes_before
    expected = [
        ("a", 1, None, "2001", "same", None),
        ("b", 1, 2, "2001", None, "corrected"),
        ("b", 2, 5, "2001", "fixed", "corrected"),
        ("b", 5, None, "2001", None, None),
        ("c", 1, 2, None, None, "withdrawn"),
        ("c", 5, None, None, None, None),
        ("d", 5, None, "2005", "new", None),
    ]
    assert_same_rows(collect_rows(history_df), expected)
    for release, patents in releases.items():
        assert_same_rows(collect_rows(as_of(history_df, release)), patents)
    with pytest.raises(ValueError, match="already at release 5"):
        apply_release(2)


def test_key_crosswalk(spark, tmp_path):
    def create_patents_df(*numbers):
        rows = [
            (i, n, "design" if n == "D1" else "utility") for i, n in enumerate(numbers)
        ]
        return create_local_df(spark, rows, "src_row long, number string, type string")

    previous = create_patents_df("1", "2", "2", "9", None)
    current = create_patents_df("1.0", "3", "D1", "2", "2", None)
    write_key_crosswalk(previous, current, str(tmp_path))
    expected = [("1", 0, 0, "same"), ("2", 1, 3, "moved"), ("3", None, 1, "added")]
    assert_same_rows(collect_rows(spark.read.parquet(str(tmp_path))), expected)


def test_scratch_cleans_up_only_its_own_tables(spark):
    staged_df = stage(spark.range(3), "kept")
    with Scratch(spark, "test") as scratch:
        files = scratch.stage(spark.range(3), "passing").inputFiles()
        paths = [Path(file.removeprefix("file://")) for file in files]
        assert paths and all(path.exists() for path in paths)
    assert not any(path.exists() for path in paths)
    assert staged_df.count() == 3


def test_run_folder_requires_checkpoint_dir_on_cluster():
    sc = SimpleNamespace(
        master="yarn", applicationId="app", getCheckpointDir=lambda: None
    )
    fake_spark = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared/"}, sparkContext=sc
    )
    assert run_folder(fake_spark).startswith("hdfs:///shared/grantmill-app-")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        run_folder(SimpleNamespace(conf={}, sparkContext=sc))
