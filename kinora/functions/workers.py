"""State that a Python worker keeps from one task to the next."""

from __future__ import annotations

import sys
import types
from collections.abc import Callable
from hashlib import sha256
from typing import TypeVar

Made = TypeVar("Made")
_NAME = "_kept_by_worker"
#: States a worker keeps; it outlives its jobs, so the one unused for longest makes room for the next.
STATES = 4


def once_per_worker(key: str, make: Callable[[], Made]) -> Made:
    """What ``make`` returned when this worker process first asked for ``key``.

    A key that ``STATES`` others have followed since its last use is made anew.

    Functions reach the workers by value, so their module's globals start afresh in every
    task; the state therefore lives in a module of its own that only this process has.
    """
    kept = sys.modules.setdefault(_NAME, types.ModuleType(_NAME)).__dict__.setdefault("states", {})
    if key in kept:
        kept[key] = kept.pop(key)
    else:
        while len(kept) >= STATES:
            del kept[next(iter(kept))]
        kept[key] = make()
    return kept[key]


def key_of(value: object) -> str:
    """A key for ``once_per_worker`` that jobs over equal values share, so that a worker keeps one state for all."""
    return sha256(repr(value).encode()).hexdigest()
