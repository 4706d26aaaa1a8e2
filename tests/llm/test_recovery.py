"""Test that results are unaffected by shuffle file loss and input row order."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

import pytest

from tests.llm.operators import BENCHMARK_ITEM, OPERATORS
from tests.llm.support import collect_by_id, make_df, random_text
from tillstone.llm.near_dedup import drop_near_duplicates

STEPS = OPERATORS | {"survivors": drop_near_duplicates}
JOBS_BETWEEN_FAILURES = 3


def make_documents():
    """Build rows with unique texts, exact duplicates, near-duplicates and shared passages."""
    texts = [random_text(n, 150) for n in range(20)]
    texts += [*texts[:4], *(f"{text} {random_text(99, 3)}" for text in texts[2:8])]
    texts += [
        f"{random_text(n, 60)} {random_text(98, 90)} {BENCHMARK_ITEM}"
        for n in range(30, 34)
    ]
    return [(n, text, "en", f"site{n % 3}.example") for n, text in enumerate(texts)]


@contextmanager
def losing_shuffles(spark):
    """Simulate losing all shuffle files every few jobs by reporting the worker as removed."""
    sc = spark.sparkContext._jsc.sc()
    stop_event = Event()
    scheduler = sc.dagScheduler()
    host = sc.env().blockManager().blockManagerId().host()

    def inject_failures():
        n_failures, next_failure_job = 0, 0
        while not stop_event.wait(0.02):
            if scheduler.numTotalJobs() >= next_failure_job:
                scheduler.workerRemoved("worker", host, "removed by the test")
                n_failures = n_failures + 1
                next_failure_job = scheduler.numTotalJobs() + JOBS_BETWEEN_FAILURES
        return n_failures

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_failures)
        try:
            yield
        finally:
            stop_event.set()
    assert future.result() > 0


@pytest.mark.parametrize("name", STEPS)
def test_results_match_baseline_after_shuffle_loss(spark, name):
    baseline = collect_by_id(STEPS[name](make_df(spark, make_documents())))
    with losing_shuffles(spark):
        actual = collect_by_id(
            STEPS[name](make_df(spark, make_documents()[::-1]).repartition(2, "source"))
        )
    assert baseline and actual == baseline
