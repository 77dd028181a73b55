"""Command line: ``python -m orbitgauge JOB DATA_DIR [name=value ...]``."""

import argparse
import dataclasses
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence

from orbitgauge.jobs import discover_jobs
from orbitgauge.plans.datasets import import_cache
from orbitgauge.session import build_session


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] | None = None
) -> None:
    jobs = jobs or discover_jobs() | {"import_cache": import_cache}
    summaries = "\n".join(
        f"  {name:26}{inspect.getdoc(job).splitlines()[0]}"
        for name, job in sorted(jobs.items())
    )
    parser = argparse.ArgumentParser(
        prog="orbitgauge",
        epilog=f"jobs:\n{summaries}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=sorted(jobs), metavar="JOB")
    parser.add_argument(
        "data_dir", metavar="DATA_DIR", help="the folder that holds the input tables"
    )
    parser.add_argument(
        "settings",
        nargs="*",
        metavar="name=value",
        help="a parameter of the job, as JSON or text",
    )
    parser.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the result here as Parquet instead of showing it",
    )
    parser.add_argument(
        "--master", help="a Spark master, if spark-submit does not set one"
    )
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(message)s")
    logging.getLogger("orbitgauge").setLevel(logging.INFO)
    job = jobs[args.job]
    result_df = job(
        build_session(args.master),
        args.data_dir,
        **parse_job_arguments(job, args.settings),
    )
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(truncate=40)


def parse_job_arguments(job: Callable, settings: Sequence[str]) -> dict:
    """Parse ``name=value`` strings into keyword arguments for the job."""
    defaults = {
        name: parameter.default
        for name, parameter in inspect.signature(job).parameters.items()
    }
    kwargs = {}
    for setting in settings:
        name, _, raw_value = setting.partition("=")
        try:
            value = json.loads(raw_value)
        except json.JSONDecodeError:
            value = raw_value
        kwargs[name] = _apply_override(defaults.get(name), value)
    return kwargs


def _apply_override(default, value):
    """Override a default: a JSON object merges into a dataclass; a list of objects replaces a tuple of dataclasses."""
    if dataclasses.is_dataclass(default) and isinstance(value, dict):
        overrides = {
            name: _apply_override(getattr(default, name), field)
            for name, field in value.items()
        }
        return dataclasses.replace(default, **overrides)
    if isinstance(default, tuple) and default and dataclasses.is_dataclass(default[0]):
        return tuple(type(default[0])(**fields) for fields in value)
    return value
