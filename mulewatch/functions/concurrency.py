"""Run independent Spark jobs concurrently, so that one job's short stages can use cores another leaves idle."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_JOBS = 8


@contextmanager
def alongside(
    spark: SparkSession, max_workers: int = MAX_CONCURRENT_JOBS
) -> Iterator[Callable[..., Future]]:
    """Yield a function that submits background jobs. On exit, wait for all jobs and propagate any failure.

    Jobs inherit the caller's job group and scratch scope. They start in submission order, ``max_workers`` at a time.
    """
    futures = []
    with ThreadPoolExecutor(max_workers) as pool:

        def submit(job: Callable, *args: Any) -> Future:
            futures.append(
                pool.submit(
                    copy_context().run, inheritable_thread_target(spark)(job), *args
                )
            )
            return futures[-1]

        yield submit
    for future in futures:
        future.result()


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run jobs concurrently and return their results in submission order."""
    with alongside(spark) as submit:
        futures = list(map(submit, jobs))
    return [future.result() for future in futures]
