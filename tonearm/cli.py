"""Command-line interface for running a job by name: `python -m tonearm JOB FOLDER [name=value ...]`."""

import argparse
import importlib
import inspect
import json
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone
from types import ModuleType
from typing import get_args

from pyspark.sql import DataFrame

from tonearm import plans
from tonearm.session import build_session


def all_jobs(package: ModuleType = plans) -> dict[str, Callable[..., DataFrame]]:
    """Return a package's jobs by name. A job is a public function that takes `spark` first and returns a DataFrame."""
    jobs = {}
    for module_info in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
        for name, job in inspect.getmembers(
            importlib.import_module(module_info.name), inspect.isfunction
        ):
            signature = inspect.signature(job)
            is_job = (
                list(signature.parameters)[:1] == ["spark"]
                and signature.return_annotation is DataFrame
            )
            if (
                is_job
                and job.__module__ == module_info.name
                and not name.startswith("_")
            ):
                jobs[name] = job
    return jobs


def _parse_argument(job: Callable, name: str, raw_value: str):
    """Parse a value using the job parameter's annotation: as a string, an ISO date or datetime, or otherwise JSON."""
    annotation = job.__annotations__.get(name)
    accepted_types = (
        (annotation, *get_args(annotation))
        if type(None) in get_args(annotation)
        else (annotation,)
    )
    if str in accepted_types:
        return raw_value
    if datetime in accepted_types:
        timestamp = datetime.fromisoformat(raw_value)
        return (
            timestamp.astimezone(timezone.utc)
            if timestamp.tzinfo
            else timestamp.replace(tzinfo=timezone.utc)
        )
    return (
        date.fromisoformat(raw_value)
        if date in accepted_types
        else json.loads(raw_value)
    )


def main(argv: Sequence[str] | None = None, package: ModuleType = plans) -> None:
    """List the available jobs, or run one and show or save its result."""
    jobs = all_jobs(package)
    parser = argparse.ArgumentParser(
        package.__name__, description="Run a job. Without arguments, list all jobs."
    )
    parser.add_argument("job", nargs="?", metavar="JOB")
    parser.add_argument(
        "folder", nargs="?", metavar="FOLDER", help="the folder that the job reads"
    )
    parser.add_argument(
        "settings",
        nargs="*",
        metavar="name=value",
        help="further parameters of the job",
    )
    parser.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the returned rows to this new folder as Parquet",
    )
    args = parser.parse_intermixed_args(argv)

    if args.job is None:
        for name, job in sorted(jobs.items()):
            print(f"{name}: {job.__doc__.splitlines()[0]}")
        return
    if args.job not in jobs or args.folder is None:
        parser.error("name one of the listed jobs and the folder that it reads")
    job = jobs[args.job]
    try:
        raw_settings = dict(setting.split("=", 1) for setting in args.settings)
        job_kwargs = {
            name: _parse_argument(job, name, raw_value)
            for name, raw_value in raw_settings.items()
        }
        inspect.signature(job).bind(None, args.folder, **job_kwargs)
    except (TypeError, ValueError) as error:
        parser.error(f"bad parameters for {args.job}: {error}")

    result_df = job(build_session(), args.folder, **job_kwargs)
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(truncate=40)
