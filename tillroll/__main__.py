"""Run the report job from the command line.

    python -m tillroll --input <folder of landed tables> --output <report root>

The session comes from ``spark-submit`` or, when run directly, is created
with the job's defaults; set ``spark.checkpoint.dir`` to a folder all
executors share.
"""

from __future__ import annotations

import argparse

from tillroll.plans.job import run_all_reports
from tillroll.plans.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tillroll", description=__doc__.splitlines()[0])
    parser.add_argument("--input", required=True, help="folder holding <table>.parquet and source_schemas")
    parser.add_argument("--output", required=True, help="root folder of the published reports")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json"])
    parser.add_argument(
        "--parallel-output",
        action="store_true",
        help="write each report as many files instead of one (for very large reports)",
    )
    args = parser.parse_args(argv)
    spark = build_session()
    counts = run_all_reports(
        spark, args.input, args.output, single_file=not args.parallel_output, fmt=args.format
    )
    for row in counts.collect():
        print(f"{row.report}\t{row.rows}")


if __name__ == "__main__":
    main()
