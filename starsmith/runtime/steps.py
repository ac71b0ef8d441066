"""Run load steps concurrently and retry failed steps."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from dataclasses import dataclass
from threading import Event
from time import sleep
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from starsmith.errors import InvalidData

logger = logging.getLogger(__name__)

Item = TypeVar("Item")
Result = TypeVar("Result")


@dataclass(frozen=True)
class Retry:
    """Retry policy for a failed step: up to ``times`` retries, each after ``delay`` seconds."""

    times: int = 1
    delay: float = 120.0

    def run(self, name: str, step: Callable[[], Result]) -> Result:
        """Run ``step`` with retries. ``InvalidData`` is raised immediately, since a retry would fail the same way."""
        for _ in range(self.times):
            try:
                return step()
            except InvalidData:
                raise
            except Exception:
                logger.warning(
                    "%s failed; trying again in %g s", name, self.delay, exc_info=True
                )
                sleep(self.delay)
        return step()


RETRY_ONCE = Retry()
NO_RETRY = Retry(times=0)


def map_concurrently(
    spark: SparkSession,
    work: Callable[[Item], Result],
    items: Iterable[Item],
    at_once: int = 8,
) -> list[Result]:
    """Apply ``work`` to each item in a thread pool, so that the resulting Spark jobs run concurrently.

    After a failure, pending items are skipped. Running items finish, and then the first error is raised.
    """
    failed = Event()

    def run_unless_failed(item: Item) -> Result | None:
        if failed.is_set():
            return None
        try:
            return work(item)
        except BaseException:
            failed.set()
            raise

    with ThreadPoolExecutor(at_once) as pool:
        # Each item gets its own copy of the caller's context variables and Spark local properties.
        futures = [
            pool.submit(
                copy_context().run,
                inheritable_thread_target(spark)(run_unless_failed),
                item,
            )
            for item in items
        ]
    return [future.result() for future in futures]


def run_concurrently(
    spark: SparkSession, steps: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run zero-argument callables using ``map_concurrently``."""
    return map_concurrently(spark, lambda step: step(), steps)
