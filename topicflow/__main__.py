"""Run one job over a tables folder and write its result as Parquet.

    python -m topicflow --list
    python -m topicflow top_terms_by_prediction /data/tables /data/out/clouds
    spark-submit --py-files topicflow.zip topicflow/__main__.py <job> <tables_dir> <output>

The output location must not exist yet; nothing is overwritten.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import DataFrame

from topicflow.plans import classification, curation, media, messaging, reports, upkeep
from topicflow.session import build_session

MODULES = [reports, curation, messaging, classification, media, upkeep]


def jobs() -> dict:
    """Every plan function of (spark, tables_dir), by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                sig = inspect.signature(fn)
                if list(sig.parameters)[:2] == ["spark", "tables_dir"] and sig.return_annotation in ("DataFrame", DataFrame):
                    found[name] = fn
    return found


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="topicflow", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("tables_dir", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("output", nargs="?", help="new Parquet location for the result")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name, fn in sorted(available.items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
        return
    if args.job not in available or not args.tables_dir or not args.output:
        parser.error("give a known job, a tables folder and an output location")
    spark = build_session(f"topicflow-{args.job}")
    available[args.job](spark, args.tables_dir).write.mode("errorifexists").parquet(args.output)


if __name__ == "__main__":
    main()
