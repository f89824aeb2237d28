"""Command line runner: ``python -m cohortkit list`` and ``python -m cohortkit run NAME ROOT OUT``.

``run`` executes one report or job over the tables in ROOT and writes its rows to OUT (a new folder)
as Parquet, or as CSV with ``--format csv``. Spark settings come from ``spark-submit`` or the
environment; ``--master`` and ``--shuffle-partitions`` override them for a quick local run.
"""

from __future__ import annotations

import argparse
import sys

from cohortkit.plans.catalog import REPORTS, describe


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m cohortkit")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the reports and jobs")
    run = sub.add_parser("run", help="run one report or job and write its rows")
    run.add_argument("name", choices=sorted(REPORTS))
    run.add_argument("root", help="folder holding the input tables as <name>.parquet")
    run.add_argument("out", help="new folder for the result")
    run.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    run.add_argument("--master", default=None)
    run.add_argument("--shuffle-partitions", type=int, default=None)
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in sorted(REPORTS):
            print(f"{name}\t{describe(name)}")
        return 0

    from cohortkit.session import build_session
    from cohortkit.sources.files import write_csv

    spark = build_session(args.master, app_name=f"cohortkit-{args.name}",
                          shuffle_partitions=args.shuffle_partitions)
    result = REPORTS[args.name](spark, args.root)
    if args.format == "csv":
        write_csv(result, args.out)
    else:
        result.write.mode("errorifexists").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
