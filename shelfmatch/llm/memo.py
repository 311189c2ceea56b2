"""Memoization for functions that run inside tasks."""

from __future__ import annotations

from collections.abc import Callable, Hashable
from functools import wraps
from typing import TypeVar

Result = TypeVar("Result")


def remembered(function: Callable[..., Result]) -> Callable[..., Result]:
    """Like ``functools.cache``, whose wrappers are pickled by name and so would need this package on every executor."""
    results: dict[tuple, Result] = {}

    @wraps(function)
    def look_up(*arguments: Hashable) -> Result:
        if arguments not in results:
            results[arguments] = function(*arguments)
        return results[arguments]

    return look_up
