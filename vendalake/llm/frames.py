"""Frames of texts in sizes that a Python worker can hold together with what it makes of them."""

from __future__ import annotations

import ctypes
from collections.abc import Iterable, Iterator
from typing import TypeVar

import pandas as pd
import pyarrow as pa

Frame = TypeVar("Frame", pd.DataFrame, pd.Series)


def give_back_memory() -> None:
    """Return freed memory to the system: workers live on between tasks, and several share a machine."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def slices(frames: Iterable[Frame], rows: int = 500) -> Iterator[Frame]:
    """The same rows in frames of at most ``rows``; at the end, memory no longer used is given back.

    A text's words or ids take many times its own memory.
    """
    for frame in frames:
        for start in range(0, len(frame), rows):
            yield frame.iloc[start : start + rows]
    frame = None
    give_back_memory()
