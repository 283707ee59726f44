import os

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from grantmill.sources.release import Release
from grantmill.streaming import sql, tables
from grantmill.streaming.live_table import read_source_stream
from tests.support import assert_matches_sql, collect_rows

CASES = {
    tables.live_citation_counts: ("uspatentcitation", sql.CITATION_COUNTS),
    tables.live_newest_patents: ("patent", sql.NEWEST_PATENTS),
    tables.live_most_cited_patents: ("uspatentcitation", sql.MOST_CITED_PATENTS),
    tables.live_owner_counts: ("patent_assignee", sql.OWNER_COUNTS),
    tables.live_inventor_locations: ("patent_inventor", sql.INVENTOR_LOCATIONS),
}


def open_live_table(spark, table_factory, tables_dir, work_dir):
    source = CASES[table_factory][0]
    (work_dir / "inbox").mkdir(parents=True, exist_ok=True)
    stream_df = read_source_stream(
        spark, str(work_dir / "inbox"), source, files_per_batch=1
    )
    return table_factory(
        {**Release(spark, tables_dir), source: stream_df}, str(work_dir)
    )


def random_split_table(path, num_splits):
    table = pq.read_table(path)
    permutation = np.random.default_rng(0).permutation(table.num_rows)
    return [table.take(indices) for indices in np.array_split(permutation, num_splits)]


@pytest.mark.parametrize("live_table", CASES)
def test_live_table_applies_batches_exactly_once_across_failures(
    spark, on_every_release, tmp_path, live_table
):
    source, expected_sql = CASES[live_table]

    def check_recovery(tables_dir):
        work_dir = tmp_path / tables_dir.rpartition("/")[2]
        live = open_live_table(spark, live_table, tables_dir, work_dir)
        for index, part in enumerate(
            random_split_table(f"{tables_dir}/{source}.parquet", 3)
        ):
            pq.write_table(part, work_dir / f"inbox/{index}.parquet")

        original_upsert = live.table.upsert
        failure_points = ["after storing", "before storing"]

        def failing_upsert(batch_df, batch_id):
            if batch_id == 0 or failure_points[-1] == "after storing":
                original_upsert(batch_df, batch_id)
            if batch_id == 1:
                raise OSError(f"power cut {failure_points.pop()}")

        live.table.upsert = failing_upsert
        while failure_points:
            with pytest.raises(StreamingQueryException, match="power cut"):
                live.catch_up()

        restarted = open_live_table(spark, live_table, tables_dir, work_dir)
        assert_matches_sql(restarted.catch_up(), expected_sql, tables_dir)

    on_every_release(check_recovery)


def test_ranking_updates_for_each_new_file_regardless_of_age(
    spark, hand_made_dir, tmp_path
):
    live = open_live_table(spark, tables.live_newest_patents, hand_made_dir, tmp_path)
    patents = pq.read_table(f"{hand_made_dir}/patent.parquet")

    def refresh_ranking():
        return sorted(collect_rows(live.catch_up().select("position", "patent_number")))

    assert refresh_ranking() == []
    pq.write_table(patents.take([3]), tmp_path / "inbox/recent.parquet")
    assert refresh_ranking() == [(1, "10000000")]
    pq.write_table(patents.take([1]), tmp_path / "inbox/late.parquet")
    os.utime(tmp_path / "inbox/late.parquet", (1e9, 1e9))
    assert refresh_ranking() == [(1, "10000000"), (2, "4000001")]
