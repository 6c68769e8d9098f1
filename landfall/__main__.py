"""Command line: run one ready-made job over a folder of tables.

    python -m landfall <job> <data_dir> [--show N] [--out PATH]
    python -m landfall --list

``<job>`` is a job function name from ``landfall.jobs`` (for example
``current_view_update`` or ``ingest_delta``). ``--out`` writes the result as
Parquet; otherwise the first rows are shown.
"""

from __future__ import annotations

import argparse
import inspect

from landfall.jobs import catalog, export, extract, landing, profile, runs, tasks, views

MODULES = [catalog, export, extract, landing, profile, runs, tasks, views]


def available_jobs() -> dict:
    jobs = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                params = list(inspect.signature(fn).parameters)
                if params == ["spark", "data_dir"]:
                    jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="landfall", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--out")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        for name, fn in sorted(jobs.items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return
    if args.job not in jobs or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing data_dir; see --list")
    from landfall.session import build_session

    spark = build_session()
    result = jobs[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
