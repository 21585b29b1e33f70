"""Discover the library's jobs by name.

A job is a public function in one of the job packages that takes a SparkSession and the raw data
directory, and returns a DataFrame.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

from shoptrail.sources.sql_files import load_sql

JOB_PACKAGES = (
    "plans",
    "incremental",
    "streaming",
    "quality",
    "audit",
    "marketing",
    "customers",
    "products",
    "sketches",
    "models",
)

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return all jobs, keyed by function name."""
    jobs = {}
    for package in JOB_PACKAGES:
        for module_info in pkgutil.iter_modules(
            importlib.import_module(f"shoptrail.{package}").__path__
        ):
            module = importlib.import_module(f"shoptrail.{package}.{module_info.name}")
            for name, function in inspect.getmembers(module, inspect.isfunction):
                if (
                    function.__module__ == module.__name__
                    and not name.startswith("_")
                    and _is_job(function)
                ):
                    jobs[name] = function
    return jobs


def read_reference_sql(job: Job) -> str | None:
    """Load the DuckDB reference query for the job's default settings, stored next to its module.

    The query is written for clarity rather than scale, and tests compare the job's output against it.
    Returns None for jobs that cannot be expressed in SQL, such as estimates and models.
    """
    path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return load_sql(path) if path.exists() else None


def _is_job(function: Callable) -> bool:
    signature = inspect.signature(function, eval_str=True)
    return (
        list(signature.parameters)[:2] == ["spark", "data_dir"]
        and signature.return_annotation is DataFrame
    )
