"""Command line: run one job over a data folder and write every table it produces.

    python -m pitwall JOB DATA_FOLDER OUTPUT_FOLDER [--master URL] [--checkpoint-dir DIR] [--audit-log DIR]

The output folder gets one Parquet folder per table (for a sale run: outcomes,
tickets, ticket_orders, order_items, audit_log). With --audit-log, the job's changes are
appended to the lasting log in that folder instead.
"""

from __future__ import annotations

import argparse

from pitwall.config import build_session
from pitwall.plans.outputs import write_outputs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="pitwall")
    parser.add_argument("job")
    parser.add_argument("data")
    parser.add_argument("out")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--checkpoint-dir", default=None)
    parser.add_argument("--audit-log", default=None)
    args = parser.parse_args(argv)
    conf = {"spark.checkpoint.dir": args.checkpoint_dir} if args.checkpoint_dir else {}
    spark = build_session(args.master, f"pitwall-{args.job}", **conf)
    try:
        for name in write_outputs(spark, args.job, args.data, args.out, args.audit_log):
            print(name)
    finally:
        spark.stop()


if __name__ == "__main__":
    main()
