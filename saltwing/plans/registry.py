"""Discovery and lookup of the built-in jobs."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module
from typing import Any

from pyspark.sql import DataFrame

TOPICS = (
    "loading",
    "load_checks",
    "store",
    "reading",
    "series",
    "events",
    "search",
    "live",
    "estimates",
    "learning",
)

# A job takes a session and a dataset directory, and may have additional parameters with defaults.
Job = Callable[..., DataFrame]


def get_topic_jobs(topic: str) -> dict[str, Job]:
    """Return the public functions of a topic's jobs module, in definition order."""
    module = import_module(f"{__package__}.{topic}.jobs")
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_jobs() -> dict[str, Job]:
    return {
        name: job for topic in TOPICS for name, job in get_topic_jobs(topic).items()
    }


def find_job(name: str) -> Job:
    job = get_all_jobs().get(name)
    if job is None:
        raise ValueError(f"there is no job {name}")
    return job


def get_job_summary(job: Job) -> str:
    return job.__doc__.splitlines()[0]


def get_job_parameters(job: Job) -> dict[str, Any]:
    """Return a job's optional parameters and their defaults."""
    optional_parameters = list(inspect.signature(job).parameters.values())[2:]
    return {parameter.name: parameter.default for parameter in optional_parameters}
