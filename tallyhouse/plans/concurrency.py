"""Submits independent Spark jobs together.

Spark's scheduler runs jobs from several driver threads side by side, so
independent table loads share the cluster instead of waiting for each
other.  Results come back in the order the tasks were given; the first
failure is raised once the running tasks finish, and tasks not yet started
are cancelled.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor


def run_together(tasks: dict[str, Callable[[], object]], workers: int = 6) -> dict[str, object]:
    if not tasks:
        return {}
    with ThreadPoolExecutor(max_workers=min(workers, len(tasks))) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
        error = None
        results = {}
        for name, future in futures.items():
            if error is not None:
                future.cancel()
                continue
            try:
                results[name] = future.result()
            except Exception as exc:
                error = exc
        if error is not None:
            raise error
    return results
