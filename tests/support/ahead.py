"""Run jobs concurrently before the tests that check them, since a single small job leaves most cores idle."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

MAX_CONCURRENT_JOBS = 4


def submit_selected_jobs(
    request: pytest.FixtureRequest, run_job: Callable[[str], object]
) -> Iterator[dict[str, Future]]:
    """Submit ``run_job(job)`` for the ``job`` parameter of each selected test using the calling module fixture."""
    module_items = [
        item for item in request.session.items if item.module is request.module
    ]
    jobs = dict.fromkeys(
        item.callspec.params["job"]
        for item in module_items
        if request.fixturename in item.fixturenames
    )
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        yield {job: pool.submit(run_job, job) for job in jobs}
        pool.shutdown(cancel_futures=True)
