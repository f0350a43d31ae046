"""Run independent Spark jobs concurrently to use cores that would otherwise be idle."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


@contextmanager
def overlapping(spark: SparkSession) -> Iterator[Callable[..., Future]]:
    """Yield a function that submits jobs to a thread pool, and wait for all of them on exit.

    Jobs inherit the caller's job group and scratch scope, so they are cancelled and cleaned up with the caller.
    """
    with ThreadPoolExecutor() as pool:
        yield lambda job, *args: pool.submit(
            copy_context().run, inheritable_thread_target(spark)(job), *args
        )


def run_concurrently(spark: SparkSession, job: Callable, inputs: Iterable) -> list:
    """Run ``job`` on each input concurrently and return the results in input order."""
    with overlapping(spark) as submit:
        futures = [submit(job, value) for value in inputs]
    return [future.result() for future in futures]
