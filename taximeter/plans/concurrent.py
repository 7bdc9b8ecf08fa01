"""Submitting independent Spark jobs at the same time.

The five marts are small and independent; run one after another, each leaves
most of the cluster idle while its last tasks finish. Submitting them from a
few driver threads lets Spark schedule their tasks together.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

T = TypeVar("T")

MAX_CONCURRENT_JOBS = 5


def run_all_at_once(tasks: dict[str, Callable[[], T]], workers: int = MAX_CONCURRENT_JOBS) -> dict[str, T]:
    """Run each named task (a function that triggers Spark jobs) in its own thread.

    Returns the results by name, in the order given; the first failure is raised.
    """
    with ThreadPoolExecutor(max_workers=max(1, min(workers, len(tasks)))) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
        return {name: future.result() for name, future in futures.items()}
