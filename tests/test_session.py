import time

import pytest

from grantmill.session import SQL_DEFAULTS, get_session, run_concurrently


def test_concurrent_results_preserve_input_order(spark):
    def double_after_delay(number):
        time.sleep(0.05 / number)
        return number * 2

    assert run_concurrently(spark, double_after_delay, [1, 2, 3, 4], at_once=3) == [
        2,
        4,
        6,
        8,
    ]


def test_failure_waits_for_running_jobs_and_cancels_pending_jobs(spark):
    finished = []

    def job(number):
        if number == 1:
            raise OSError("power cut")
        time.sleep(1)
        finished.append(number)

    with pytest.raises(OSError, match="power cut"):
        run_concurrently(spark, job, range(20), at_once=2)
    assert 0 in finished and 19 not in finished


def test_jobs_inherit_callers_job_group(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "nightly")
    try:
        job_groups = run_concurrently(spark, sc.getLocalProperty, ["spark.jobGroup.id"])
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert job_groups == ["nightly"]


def test_explicit_config_overrides_defaults(spark, configure):
    key = "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold"
    assert spark.conf.get(key) == SQL_DEFAULTS[key]
    configure({key: "1m"})
    assert get_session({key: "2m"}).conf.get(key) == "2m"
