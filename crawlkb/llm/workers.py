"""Tables that a Python worker keeps from task to task, those of one kind of task at a time."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

import pyarrow as pa

_HELD: dict[tuple, Any] = {}


def held(key: tuple, make: Callable[[], Any]) -> Any:
    """What ``make`` returns, made once and kept until a task asks for something else."""
    if key not in _HELD:
        _HELD.clear()
        _HELD[key] = make()
    return _HELD[key]


def make_room() -> None:
    """Forget what earlier tasks kept; for tasks that need memory and keep nothing."""
    _HELD.clear()
    pa.default_memory_pool().release_unused()
