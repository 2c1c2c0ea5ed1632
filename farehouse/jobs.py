"""Finding the jobs of this package, and the SQL that states what each should return."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

from farehouse import plans, streaming

Job = Callable[..., DataFrame]


def all_jobs() -> dict[str, Job]:
    """Every job by name: the public functions from ``(spark, data_dir)`` and keywords to a DataFrame."""
    jobs = {}
    for package in (plans, streaming):
        for found in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            members = vars(importlib.import_module(found.name))
            jobs |= {
                name: member
                for name, member in members.items()
                if _is_job(member, found.name)
            }
    return jobs


def sql_definition(job: Job) -> str | None:
    """DuckDB SQL over the input tables that gives the job's result under its defaults, if there is any.

    It lies beside the job as ``<job>.sql``. Jobs never run it; the tests compare them with it. One SQL
    file may read from another by its name, and is then given the other as a common table expression.
    """
    texts = {
        file.stem: file.read_text() for file in Path(__file__).parent.rglob("*.sql")
    }

    def with_sources(name: str) -> list[str]:
        sources = [
            source
            for source in re.findall(r"(?:FROM|JOIN) (\w+)", texts[name])
            if source in texts
        ]
        return [
            *(needed for source in sources for needed in with_sources(source)),
            name,
        ]

    if job.__name__ not in texts:
        return None
    steps = ", ".join(
        f"{name} AS (\n{texts[name]})"
        for name in dict.fromkeys(with_sources(job.__name__))
    )
    return f"WITH {steps}\nSELECT * FROM {job.__name__}"


def _is_job(member: object, module: str) -> bool:
    if (
        not inspect.isfunction(member)
        or member.__module__ != module
        or member.__name__.startswith("_")
    ):
        return False
    signature = inspect.getfullargspec(member)
    return (
        signature.args == ["spark", "data_dir"]
        and signature.annotations.get("return") == "DataFrame"
    )
