"""Run one job: ``python -m cinelake <job> <lake> [--out PATH] [--format parquet]``.

A streaming job reads the folder of landed responses instead of a lake and needs
``--state FOLDER``, the same one in each run.  ``import_csv`` reads a folder of
headerless CSV files into the catalog table that ``--table`` names.

Under ``spark-submit`` the cluster's session is used; otherwise a local one
is built.  Without ``--out`` the job's row count is printed.
"""

from __future__ import annotations

import argparse
import sys

from cinelake.jobs import JOBS, STREAMS
from cinelake.plans.ingestion import import_csv
from cinelake.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="cinelake", description=__doc__)
    parser.add_argument("job", choices=sorted([*JOBS, *STREAMS, "import_csv"]))
    parser.add_argument("lake", help="folder holding the landed <table>.parquet datasets, landed responses or CSV files")
    parser.add_argument("--state", help="folder in which a streaming job keeps its progress and results")
    parser.add_argument("--table", help="catalog table that import_csv replaces")
    parser.add_argument("--out", help="write the result here (a new folder)")
    parser.add_argument("--format", default="parquet", help="output format for --out")
    parser.add_argument("--master", help="Spark master when not run under spark-submit")
    args = parser.parse_args(argv)
    if args.job in STREAMS and not args.state:
        parser.error(f"{args.job} needs --state")
    if args.job == "import_csv" and not args.table:
        parser.error("import_csv needs --table")

    spark = build_session(args.master, app_name=f"cinelake-{args.job}")
    if args.job in STREAMS:
        result = STREAMS[args.job](spark, args.lake, args.state)
    elif args.job == "import_csv":
        result = import_csv(spark, args.lake, args.table)
    else:
        result = JOBS[args.job](spark, args.lake)
    if args.out:
        result.write.format(args.format).mode("errorifexists").save(args.out)
        print(f"{args.job}: wrote {args.out}")
    else:
        print(f"{args.job}: {result.count()} rows")
    return 0


if __name__ == "__main__":
    sys.exit(main())
