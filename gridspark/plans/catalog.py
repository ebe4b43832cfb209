"""Every named job of the library, by name (for command-line runs and tests)."""

from __future__ import annotations

import importlib
from collections.abc import Callable

_MODULES = ["dashboard", "briefings", "forecasting", "loading", "monitoring", "maintenance", "streams"]


def _collect() -> dict[str, Callable]:
    jobs: dict[str, Callable] = {}
    for name in _MODULES:
        try:
            module = importlib.import_module(f"gridspark.plans.{name}")
        except ModuleNotFoundError as err:
            if err.name == f"gridspark.plans.{name}":
                continue
            raise
        for attr in getattr(module, "__all__", None) or dir(module):
            fn = getattr(module, attr)
            if callable(fn) and getattr(fn, "__module__", "") == module.__name__ and not attr.startswith("_"):
                jobs[attr] = fn
    return jobs


JOBS = _collect()
