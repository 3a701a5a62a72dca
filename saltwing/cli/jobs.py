"""Commands for describing and running the built-in jobs."""

from __future__ import annotations

import inspect
from argparse import Namespace
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from saltwing.cli.command import (
    OUTPUT_ARGS,
    define_argument,
    command,
    key_bytes,
    utc_time,
)
from saltwing.plans.registry import (
    TOPICS,
    Job,
    find_job,
    get_topic_jobs,
    get_job_parameters,
    get_job_summary,
)
from saltwing.session import tune_session

# Parsers for parameter types that cannot be constructed directly from a string.
_PARAMETER_PARSERS = {"bytes": key_bytes, "datetime": utc_time}


@command(
    define_argument("job", "describe this job in full", nargs="?"), needs_spark=False
)
def jobs(spark: None, options: Namespace) -> None:
    """List the built-in jobs, or describe one job and its parameters."""
    if options.job:
        job = find_job(options.job)
        print(inspect.getdoc(job))
        for name, default in get_job_parameters(job).items():
            print(
                f"  --set {name}={default.decode() if isinstance(default, bytes) else default}"
            )
        return
    for topic in TOPICS:
        print(f"\n{topic}")
        for name, job in get_topic_jobs(topic).items():
            print(f"  {name}: {get_job_summary(job)}")


@command(
    define_argument("job", "name of the job"),
    define_argument("dataset", "folder of Parquet exports"),
    define_argument(
        "--set",
        "give a parameter of the job another value",
        metavar="NAME=VALUE",
        action="append",
        default=[],
    ),
    *OUTPUT_ARGS,
)
def run(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a built-in job on a dataset."""
    job = find_job(options.job)
    tune_session(spark, options.dataset)
    return job(
        spark,
        options.dataset,
        **dict(_parse_parameter(job, override) for override in options.set),
    )


def _parse_parameter(job: Job, override: str) -> tuple[str, Any]:
    """Parse a `name=value` override, converting the value to the type of the parameter's default."""
    name, _, raw_value = override.partition("=")
    defaults = get_job_parameters(job)
    if name not in defaults:
        raise ValueError(
            f"{job.__name__} has no parameter {name}; it has {', '.join(defaults) or 'none'}"
        )
    value_type = type(defaults[name])
    return name, _PARAMETER_PARSERS.get(value_type.__name__, value_type)(raw_value)


COMMANDS = [jobs, run]
