"""Job discovery. A job is a public function in `plans` or `streaming` that takes `(spark, data_dir)`."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from flowwarden import plans, streaming


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs keyed by name, in module order."""
    registry = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, member in vars(importlib.import_module(module_info.name)).items():
                if (
                    not name.startswith("_")
                    and _is_job(member)
                    and member.__module__ == module_info.name
                ):
                    registry[name] = member
    return registry


def _is_job(member: object) -> bool:
    return inspect.isfunction(member) and list(inspect.signature(member).parameters)[
        :2
    ] == ["spark", "data_dir"]
