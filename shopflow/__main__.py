"""Run one job from the command line.

    python -m shopflow statistics.product_statistics /data/shop [--out /data/reports/stats] [--show 20]

The job is named as ``<module>.<function>`` of ``shopflow.plans``; the folder holds the shop's
tables as ``<name>.parquet``.  With ``--out`` the result is written there as Parquet.  A stream
started with the ``--progress`` folder of an earlier run goes on where that one stopped.
"""

from __future__ import annotations

import argparse
import importlib

from shopflow.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="shopflow", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="module.function under shopflow.plans, e.g. lifecycle.lifecycle_replay")
    parser.add_argument("folder", help="folder holding the tables as <name>.parquet")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--progress", help="folder for a stream's state and results")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    parser.add_argument("--master", default=None, help="Spark master (default: from spark-submit, else local[*])")
    parser.add_argument("--partitions", type=int, default=200, help="shuffle partitions")
    args = parser.parse_args(argv)
    module_name, _, function_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"shopflow.plans.{module_name}"), function_name)
    spark = build_session(args.master, shuffle_partitions=args.partitions)
    result = job(spark, args.folder, args.progress) if args.progress else job(spark, args.folder)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
