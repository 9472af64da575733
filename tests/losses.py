"""Fault injection that repeatedly drops a worker's shuffle output while jobs run."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

from pyspark.sql import SparkSession

# Use more tasks than cores so that stages are only partly complete when a failure is injected.
_SETTINGS = {
    "spark.sql.shuffle.partitions": "12",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
_PAUSE_SECONDS = 0.4


@contextmanager
def losing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Repeatedly simulate losing the worker that holds all shuffle output, then assert that a stage was retried.

    Each job gets at most one injected failure, since Spark aborts a stage after several consecutive failures.
    """
    jvm_context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    host = jvm_context.env().blockManager().blockManagerId().host()
    affected_job_ids, stop_event = set(), Event()

    def inject_failures() -> None:
        while not stop_event.wait(_PAUSE_SECONDS):
            if (
                active_job_ids := tracker.getActiveJobsIds()
            ) and affected_job_ids.isdisjoint(active_job_ids):
                affected_job_ids.update(active_job_ids)
                jvm_context.dagScheduler().workerRemoved(
                    "worker", host, "lost on purpose"
                )

    original_conf = {key: spark.conf.get(key) for key in _SETTINGS}
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_failures)
        try:
            for key, value in _SETTINGS.items():
                spark.conf.set(key, value)
            yield
        finally:
            stop_event.set()
            for key, value in original_conf.items():
                spark.conf.set(key, value)
    future.result()
    stage_ids = (
        stage_id
        for job in filter(None, map(tracker.getJobInfo, affected_job_ids))
        for stage_id in job.stageIds
    )
    assert any(
        stage.currentAttemptId
        for stage in filter(None, map(tracker.getStageInfo, stage_ids))
    )
