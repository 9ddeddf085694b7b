"""Running independent writes side by side."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(*steps: Callable[[], object]) -> list:
    """Run the steps at once, so that the last tasks of one do not leave the cluster idle.

    Returns their results in order. If one fails, the others still finish before it raises.
    """
    inherit = inheritable_thread_target(SparkSession.active())
    with ThreadPoolExecutor(len(steps)) as pool:
        started = [pool.submit(inherit(step)) for step in steps]
    return [step.result() for step in started]
