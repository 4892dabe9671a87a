"""Look up plans by name."""

import inspect
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from logweir.plans import (
    engagement,
    enrichment,
    exports,
    inactivity,
    quality,
    transforms,
    typed,
)

Plan = Callable[[SparkSession, str], DataFrame]


def all_plans() -> dict[str, Plan]:
    """Return all public functions defined in the plan modules, keyed by name."""
    return {
        name: plan
        for module in (
            transforms,
            enrichment,
            inactivity,
            engagement,
            exports,
            quality,
            typed,
        )
        for name, plan in vars(module).items()
        if inspect.isfunction(plan)
        and plan.__module__ == module.__name__
        and name[0] != "_"
    }


def equivalent_sql() -> dict[str, str]:
    """Return the equivalent DuckDB query over the table views for each plan that has one."""
    sql_dir = files("logweir.plans") / "sql"
    shared_sql = (sql_dir / "parsed_records.sql").read_text()
    sql_files = {name: sql_dir / f"{name}.sql" for name in all_plans()}
    return {
        name: f"{shared_sql}SELECT * FROM (\n{sql_file.read_text()})"
        for name, sql_file in sql_files.items()
        if sql_file.is_file()
    }
