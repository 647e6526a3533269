"""Test that operators that shuffle return the same rows when a worker's shuffle outputs are lost mid-run."""

import threading
from collections import Counter
from contextlib import contextmanager

import pytest

from peneira.llm import queries

JOBS_BETWEEN_WORKER_FAILURES = 3


@contextmanager
def losing_workers(spark):
    """Report the only host as lost every few jobs, forcing Spark to recompute its shuffle outputs."""
    context = spark.sparkContext
    scheduler = context._jsc.sc().dagScheduler()
    status_tracker = context.statusTracker()
    host = context._jsc.sc().env().blockManager().blockManagerId().host()
    affected_job_ids = []
    stop_event = threading.Event()

    def inject_failures():
        while not stop_event.wait(0.01):
            job_ids = status_tracker.getActiveJobsIds()
            if job_ids and (
                not affected_job_ids
                or min(job_ids) >= affected_job_ids[-1] + JOBS_BETWEEN_WORKER_FAILURES
            ):
                affected_job_ids.append(max(job_ids))
                scheduler.workerRemoved("worker", host, "lost on purpose")

    injector_thread = threading.Thread(target=inject_failures)
    injector_thread.start()
    try:
        yield affected_job_ids
    finally:
        stop_event.set()
        injector_thread.join()


@pytest.mark.parametrize(
    "job",
    [
        queries.token_files,
        queries.source_mix,
        queries.jaccard_join,
        queries.line_dedup,
        queries.nearest_embeddings,
        queries.quality_rules,
        queries.lexical_search,
        queries.token_alignment,
    ],
)
def test_results_are_unchanged_after_shuffle_recomputation(spark, small_dir, job):
    expected = Counter(job(spark, small_dir).collect())
    with losing_workers(spark) as affected_job_ids:
        actual = Counter(job(spark, small_dir).collect())
    assert affected_job_ids and expected and actual == expected
