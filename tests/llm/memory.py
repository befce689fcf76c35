import tracemalloc
from collections.abc import Callable
from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context

import pyarrow as pa


def run_with_peak_memory_mb(func: Callable, *args: object) -> tuple[object, float]:
    """Run `func` in a new process; return its result and NumPy plus Arrow peak memory in MiB."""
    with ProcessPoolExecutor(1, get_context("spawn")) as executor:
        return executor.submit(_measure_peak_memory, func, args).result()


def _measure_peak_memory(func: Callable, args: tuple) -> tuple[object, float]:
    # Arrow imports pandas when it builds its first array, so keep that out of the measurement.
    pa.array([0])
    tracemalloc.start()
    result = func(*args)
    peak_bytes = (
        tracemalloc.get_traced_memory()[1] + pa.default_memory_pool().max_memory()
    )
    return result, peak_bytes / 2**20
