"""Run one job from the command line and print its rows.

    python -m tradelens JOB FOLDER [--rows N] [--cores C]

FOLDER holds the landed Parquet tables (trade_flows.parquet, countries.parquet, ...).
On a cluster, submit with spark-submit and set spark.checkpoint.dir to a shared folder.
"""

from __future__ import annotations

import argparse

from tradelens.registry import JOBS
from tradelens.session import local_session


def main() -> None:
    parser = argparse.ArgumentParser(prog="tradelens", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("folder")
    parser.add_argument("--rows", type=int, default=20)
    parser.add_argument("--cores", default="*")
    args = parser.parse_args()
    spark = local_session(cores=args.cores)
    JOBS[args.job](spark, args.folder).show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
