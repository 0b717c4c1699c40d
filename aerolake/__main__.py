"""Command line: run one job over a folder of feed tables and show or save its result.

    python -m aerolake knock_on_delays --source /data/feeds
    python -m aerolake etl_normalize_model --source /data/feeds --output /data/model
    python -m aerolake most_delayed_flights --source /data/feeds --set k=20
    python -m aerolake list
"""

from __future__ import annotations

import argparse
import inspect

from aerolake.plans import jobs
from aerolake.session import build_session


def _jobs() -> dict:
    return {name[len("run_"):]: fn for name, fn in vars(jobs).items() if name.startswith("run_") and callable(fn)}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="aerolake", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("--source", help="folder holding the five feed tables")
    parser.add_argument("--output", help="output folder for jobs that write")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=NUMBER", help="a parameter of the job, such as k=20")
    parser.add_argument("--save", help="also write the result as Parquet to this new folder")
    parser.add_argument("--master", help="Spark master, when not submitted to a cluster")
    parser.add_argument("--rows", type=int, default=20, help="rows to show")
    args = parser.parse_args(argv)
    available = _jobs()
    if args.job == "list":
        for name, fn in sorted(available.items()):
            print(f"{name:32s} {(inspect.getdoc(fn) or '').splitlines()[0] if inspect.getdoc(fn) else ''}")
        return
    if args.job not in available or not args.source:
        parser.error(f"unknown job {args.job!r} or missing --source; run 'list' to see jobs")
    fn = available[args.job]
    chosen = dict(setting.split("=", 1) for setting in args.set)
    unknown = set(chosen) - {name for name, p in inspect.signature(fn).parameters.items() if isinstance(p.default, int)}
    if unknown:
        parser.error(f"{args.job} has no parameters {sorted(unknown)}")
    spark = build_session(master=args.master)
    kwargs = {"output_dir": args.output} if args.output and "output_dir" in inspect.signature(fn).parameters else {}
    kwargs |= {name: int(value) for name, value in chosen.items()}
    result = fn(spark, args.source, **kwargs)
    if args.save:
        result.write.mode("errorifexists").parquet(args.save)
    result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
