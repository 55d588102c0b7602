"""Run the batch job on five tab-separated dump files.

    python -m reelrank RATINGS TITLES CREW PRINCIPALS NAMES [--store FOLDER] [--top N] [--raw-dump]

or on a cluster ``spark-submit --py-files reelrank.zip reelrank/__main__.py ...``.

Without ``--store`` both reports are printed (their first twenty rows);
with it they are stored as committed tables under FOLDER.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from reelrank.plans.job import console_sink, run_job, store_sink
from reelrank.sources.tsv import TablePaths


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="reelrank", description=__doc__.splitlines()[0])
    for name in ("ratings", "titles", "crew", "principals", "names"):
        parser.add_argument(name, help=f"{name} dump file or folder")
    parser.add_argument("--store", help="folder to store both reports in")
    parser.add_argument("--top", type=int, default=None, help="rank only the first N movies")
    parser.add_argument("--raw-dump", action="store_true", help="quotes are text and \\N is NULL")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("reelrank").getOrCreate()
    paths = TablePaths(args.ratings, args.titles, args.crew, args.principals, args.names)
    sink = store_sink(args.store) if args.store else console_sink
    run_job(spark, paths, sink=sink, top_n=args.top, raw_dump=args.raw_dump)


if __name__ == "__main__":
    main()
