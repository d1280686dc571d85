"""Run independent Spark actions concurrently.

Writes of separate tables share no data once their common input is
materialized, so submitting them from a few threads lets the scheduler fill
the cluster with tasks from all of them instead of running them one after
another.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor


def run_all(actions: Sequence[Callable[[], object]], max_workers: int = 6) -> list:
    """Run the callables concurrently; return their results in order and
    re-raise the first failure."""
    if len(actions) <= 1:
        return [a() for a in actions]
    with ThreadPoolExecutor(max_workers=min(max_workers, len(actions))) as pool:
        futures = [pool.submit(a) for a in actions]
        return [f.result() for f in futures]
