"""Command line: run one job over a folder of extracts and write or show its result.

    python -m tillroll <job> <source_dir> [--out PATH] [--master local[8]]
    python -m tillroll --list
"""

from __future__ import annotations

import argparse

from tillroll.plans.registry import JOBS
from tillroll.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tillroll", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("source_dir", nargs="?", help="folder holding raw_*.parquet")
    parser.add_argument("--out", help="write the result as Parquet here instead of showing it")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default from the environment")
    parser.add_argument("--list", action="store_true", help="list the available jobs")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        for name, fn in JOBS.items():
            print(f"{name:40s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return
    if not args.source_dir:
        parser.error("source_dir is required")
    spark = build_session(args.master)
    df = JOBS[args.job](spark, args.source_dir)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(50, truncate=False)


if __name__ == "__main__":
    main()
