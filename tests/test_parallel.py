"""Test result ordering, job group inheritance and failure handling for concurrent steps."""

import threading
import time

import pytest

from plugmart.parallel import started, run_concurrently
from tests.support import SimulatedCrash


def test_steps_run_concurrently_and_inherit_job_group(spark):
    barrier = threading.Barrier(2, timeout=60)
    sc = spark.sparkContext

    def run_step(num_rows):
        barrier.wait()
        return spark.range(num_rows).count(), sc.getLocalProperty("spark.jobGroup.id")

    sc.setLocalProperty("spark.jobGroup.id", "nightly")
    try:
        assert run_concurrently(spark, lambda: run_step(3), lambda: run_step(1)) == [
            (3, "nightly"),
            (1, "nightly"),
        ]
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)


def test_failure_waits_for_running_steps_and_cancels_pending_steps(spark):
    start_event = threading.Event()
    completed_steps = []

    def run_slow_step():
        start_event.set()
        time.sleep(1)
        completed_steps.append("slow")

    with pytest.raises(SimulatedCrash), started(
        spark, [run_slow_step, lambda: completed_steps.append("waiting")], at_once=1
    ):
        start_event.wait()
        raise SimulatedCrash
    assert completed_steps == ["slow"]
