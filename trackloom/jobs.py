"""Run any job on a directory of tables: ``python -m trackloom.jobs NAME DATA_DIR``."""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import cache
from types import ModuleType

from pyspark.sql import DataFrame

from trackloom import learning, plans, streaming
from trackloom.session import build_session

Job = Callable[..., DataFrame]


def _is_job(function: Callable) -> bool:
    parameters = inspect.signature(function).parameters.values()
    return [param.name for param in parameters if param.default is param.empty] == [
        "spark",
        "data_dir",
    ]


def discover_jobs(modules: Iterable[ModuleType]) -> dict[str, Job]:
    """Return the public functions in ``modules`` that require exactly ``(spark, data_dir)``, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_") and _is_job(function)
    }


@cache
def available_jobs() -> dict[str, Job]:
    """Return the event and rule jobs, keyed by name."""
    return discover_jobs(
        importlib.import_module(module.name)
        for package in (plans, streaming, learning)
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
    )


def _build_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    summaries = {
        name: inspect.getdoc(job).splitlines()[0] for name, job in jobs.items()
    }
    help_entries = (f"  {name}\n      {summaries[name]}" for name in sorted(summaries))
    parser = argparse.ArgumentParser(
        prog="trackloom-job",
        description="Run a job on a folder of tables.",
        epilog="\n".join(["jobs:", *help_entries]),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=jobs, metavar="JOB")
    parser.add_argument(
        "data_dir",
        metavar="DATA_DIR",
        help="the folder that holds each table as <name>.parquet",
    )
    parser.add_argument(
        "--output",
        help="the folder for the tables that the job maintains, if it has any",
    )
    parser.add_argument(
        "--result",
        help="write the result to this new Parquet folder instead of showing its start",
    )
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    jobs = jobs or available_jobs()
    parser = _build_parser(jobs)
    args = parser.parse_args(argv)
    job = jobs[args.job]
    if args.output and "output" not in inspect.signature(job).parameters:
        parser.error(f"{args.job} takes no --output")
    result_df = job(
        build_session(args.job),
        args.data_dir,
        **({"output": args.output} if args.output else {}),
    )
    if args.result:
        result_df.write.parquet(args.result)
    else:
        result_df.show(truncate=60)


if __name__ == "__main__":
    main()
