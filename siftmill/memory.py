"""Limit Python worker memory usage. Spark reuses workers, so memory retained by one step affects all later steps."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable
from typing import TypeVar

import pyarrow as pa

_Result = TypeVar("_Result")


def release_memory() -> None:
    """Return this process's freed memory to the OS. Arrow and libc would otherwise retain their peak allocations."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def run_and_release_memory(func: Callable[..., _Result], *args: object) -> _Result:
    """Call ``func`` on a batch or group, release the memory used by its temporary arrays and return the result."""
    result = func(*args)
    release_memory()
    return result
