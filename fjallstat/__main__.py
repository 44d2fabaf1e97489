"""Run one job from the command line.

    python -m fjallstat <job> <data_dir> [--set NAME=VALUE] [--out PATH] [--show N] [--master URL]
    python -m fjallstat <job> --text TABLE=PATH [--text TABLE=PATH] ...

``job`` is a function name from ``fjallstat.jobs``; ``--list`` shows them with
what can be set.  The result is shown (first N rows) or, with ``--out``,
written as Parquet to a new folder.  With ``--text`` the tables come from
``;``-separated text files.
"""

from __future__ import annotations

import argparse
import dataclasses
import datetime as dt
import importlib
import inspect
import sys

JOB_MODULES = ("climate", "forecast", "stations", "company", "ingest", "deliveries", "streams")


def available_jobs() -> dict:
    jobs = {}
    for name in JOB_MODULES:
        module = importlib.import_module(f"fjallstat.jobs.{name}")
        for fname, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or fname.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters.values())
            if [p.name for p in params[:2]] == ["spark", "data_dir"] and all(p.kind is p.KEYWORD_ONLY for p in params[2:]):
                jobs[fname] = fn
    return jobs


def job_settings(job) -> dict:
    """The names that can be set for a job, with their defaults; those of a forecast target singly."""
    defaults = {p.name: p.default for p in inspect.signature(job).parameters.values() if p.kind is p.KEYWORD_ONLY}
    target = defaults.pop("target", None)
    return defaults | (dataclasses.asdict(target) if target else {})


def job_arguments(job, given: dict[str, str]) -> dict:
    """Keyword arguments for a job from settings given as text, each read as its default's type."""
    defaults = job_settings(job)
    if unknown := given.keys() - defaults.keys():
        raise ValueError(f"can't set {', '.join(sorted(unknown))}; known are: {', '.join(defaults) or 'none'}")
    read = {
        name: dt.date.fromisoformat(text) if isinstance(defaults[name], dt.date) else type(defaults[name])(text)
        for name, text in given.items()
    }
    parameters = inspect.signature(job).parameters
    if "target" not in parameters:
        return read
    own = {name: value for name, value in read.items() if name in parameters}
    rest = {name: value for name, value in read.items() if name not in parameters}
    return own | {"target": dataclasses.replace(parameters["target"].default, **rest)}


def _pair(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not NAME=VALUE")
    return name, value


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m fjallstat", description="Run one fjallstat job.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--set", type=_pair, action="append", default=[], metavar="NAME=VALUE", help="change a setting of the job")
    parser.add_argument("--text", type=_pair, action="append", default=[], metavar="TABLE=PATH", help="read a table from text")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--master", default=None, help="Spark master; the session default when omitted")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        for name in sorted(jobs):
            print(name, *(f"{setting}={default}" for setting, default in job_settings(jobs[name]).items()))
        return 0
    if args.job not in jobs or bool(args.data_dir) == bool(args.text):
        parser.error(f"unknown job {args.job!r}, or not one of data_dir and --text; use --list")
    try:
        arguments = job_arguments(jobs[args.job], dict(args.set))
    except ValueError as error:
        parser.error(str(error))
    from fjallstat.session import build_session
    from fjallstat.sources.text import tables_from_text

    spark = build_session(args.master or "local[*]")
    settings = job_settings(jobs[args.job]) | arguments
    region = {"region": settings["region"]} if "region" in settings else {}
    data_dir = args.data_dir or tables_from_text(spark, dict(args.text), **region)
    result = jobs[args.job](spark, data_dir, **arguments)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
        print(f"wrote {args.out}")
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
