import threading

import pytest

from curbline.session import scoped_setting, run_concurrently


@pytest.mark.parametrize(
    "key", ["spark.sql.shuffle.partitions", "spark.sql.files.minPartitionNum"]
)
def test_scoped_setting_restores_original_value_on_error(spark, key):
    original_value = spark.conf.get(key, None)
    with pytest.raises(ZeroDivisionError), scoped_setting(spark, key, "13"):
        assert spark.conf.get(key) == "13"
        raise ZeroDivisionError
    assert spark.conf.get(key, None) == original_value


def test_actions_run_concurrently_preserving_result_order_and_job_group(spark):
    sc = spark.sparkContext
    start_barrier = threading.Barrier(3, timeout=30)

    def action(item):
        start_barrier.wait()
        return item, sc.getLocalProperty("spark.jobGroup.id")

    sc.setLocalProperty("spark.jobGroup.id", "nightly")
    try:
        assert run_concurrently(spark, action, "abc") == [
            (item, "nightly") for item in "abc"
        ]
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)


def test_run_concurrently_propagates_exceptions(spark):
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda divisor: 1 / divisor, [1, 0, 2])
