"""Predefined pipelines over a directory of captured tables: `plan(spark, data_dir) -> DataFrame`.

Plans that run a job write to a scratch directory and return the job's output. If a plan's result can
be expressed in SQL, a `<PLAN>_SQL` constant in the same module holds the equivalent DuckDB query, and
the tests compare the two results.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

Plan = Callable[..., DataFrame]


def catalog() -> dict[str, Plan]:
    """Return all plans by name. A plan is a public function in this package that takes (spark, data_dir)."""
    modules = (
        importlib.import_module(info.name)
        for info in pkgutil.iter_modules(__path__, f"{__name__}.")
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def get_plan_sql(plan: Plan) -> str | None:
    """Return the plan's equivalent DuckDB query, or None if it has none."""
    return getattr(inspect.getmodule(plan), f"{plan.__name__.upper()}_SQL", None)
