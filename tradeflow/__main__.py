"""Run one job from the command line.

    python -m tradeflow JOB TABLES [--output PATH] [--show N] [--master URL]
    spark-submit tradeflow/__main__.py JOB TABLES --output PATH

TABLES is the folder holding the input tables (``<TABLES>/<name>.parquet``).
With ``--output`` the result is written there as Parquet (the folder must not
exist); otherwise the first rows are printed.  Jobs that write intermediate
data use ``spark.checkpoint.dir``, which must name a folder shared by all
executors.
"""

from __future__ import annotations

import argparse
import sys

from tradeflow import jobs


def job_names() -> list[str]:
    return sorted(
        name
        for name in jobs.__all__
        if name not in {"RUN_ONCE"} and not name.isupper() and callable(getattr(jobs, name))
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tradeflow", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=job_names())
    parser.add_argument("tables", help="folder holding <table>.parquet inputs")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--master", help="Spark master, e.g. local[*]")
    args = parser.parse_args(argv)

    from tradeflow.session import build_session

    spark = build_session(args.master, app_name=f"tradeflow-{args.job}")
    result = getattr(jobs, args.job)(spark, args.tables)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
