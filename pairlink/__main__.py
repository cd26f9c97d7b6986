"""Run one job from the command line.

    python -m pairlink JOB TABLES_DIR [OUTPUT_DIR]
    spark-submit --py-files pairlink.zip -m pairlink JOB TABLES_DIR [OUTPUT_DIR]

Without OUTPUT_DIR the first rows are shown; with it the whole result is written
there as Parquet (the folder must not exist yet). Jobs that write files of their own,
such as reports, models or streams, put them in the folder that --out-dir names, and go
on from what an earlier run left there.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from pairlink import jobs


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_")
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="pairlink", description="Run a pairlink job over stored tables.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("tables_dir", help="folder holding the stored tables")
    parser.add_argument("output_dir", nargs="?", help="write the result here as Parquet")
    parser.add_argument("--rows", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--out-dir", help="folder for the files that the job itself writes")
    args = parser.parse_args(argv)
    job = getattr(jobs, args.job)
    if args.out_dir and "out_dir" not in inspect.signature(job).parameters:
        parser.error(f"{args.job} writes no files of its own")
    spark = SparkSession.builder.appName(f"pairlink-{args.job}").getOrCreate()
    result = job(spark, args.tables_dir, **({"out_dir": args.out_dir} if args.out_dir else {}))
    if args.output_dir:
        result.write.mode("errorifexists").parquet(args.output_dir)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
