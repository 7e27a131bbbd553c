"""Run one job from the command line.

    spark-submit --master <url> -m tally <job> <data_dir> [--out DIR] [--show N]
    python -m tally <job> <data_dir>

The job's result is written as Parquet to ``--out`` (default: a new folder under
``spark.checkpoint.dir``), and ``--show`` prints its first rows.
"""

from __future__ import annotations

import argparse
import os
import sys

from tally.plans import bank, logins, news
from tally.session import build_session, job_folder
from tally.streaming import ledger as stream_ledger_module
from tally.streaming import logins as stream_logins_module
from tally.streaming import relevancy as stream_relevancy_module
from tally.streaming import words as stream_words_module

_MODULES = (news, logins, bank, stream_ledger_module, stream_logins_module, stream_relevancy_module,
            stream_words_module)


def find_job(name: str):
    """The job function called ``name`` in the plan or streaming modules."""
    for module in _MODULES:
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_") and getattr(job, "__module__", "") == module.__name__:
            return job
    raise SystemExit(f"unknown job: {name}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tally", description="Run one tally job over a folder of tables.")
    parser.add_argument("job")
    parser.add_argument("data_dir")
    parser.add_argument("--out", default=None, help="where to write the result as Parquet")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    parser.add_argument("--master", default=None, help="Spark master; omit under spark-submit")
    parser.add_argument("--shuffle-partitions", type=int, default=200)
    args = parser.parse_args(argv)

    job = find_job(args.job)
    spark = build_session(master=args.master, shuffle_partitions=args.shuffle_partitions)
    result = job(spark, args.data_dir)
    out = args.out or os.path.join(job_folder(spark, args.job), "result")
    result.write.mode("overwrite").parquet(out)
    print(f"{args.job}: wrote {out}")
    if args.show:
        spark.read.parquet(out).show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
