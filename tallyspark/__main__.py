"""Command line: run one end-to-end job from an input table to a new output folder.

    python -m tallyspark most-frequent-word INPUT OUTPUT
    python -m tallyspark word-search WORD INPUT OUTPUT
    python -m tallyspark largest INPUT OUTPUT [--floor 0]
    python -m tallyspark average INPUT OUTPUT [--per-distinct]
    python -m tallyspark unique INPUT OUTPUT
    python -m tallyspark unique-spellings INPUT OUTPUT
    python -m tallyspark odd-even INPUT OUTPUT [--all]
    python -m tallyspark top-word-from-counts INPUT OUTPUT
    python -m tallyspark normalize-counts INPUT OUTPUT
    python -m tallyspark unique-from-counts INPUT OUTPUT
    python -m tallyspark average-from-counts INPUT OUTPUT
    python -m tallyspark stream-word-count SOURCE STATE
    python -m tallyspark incremental-word-count SOURCE STORE

The two stream commands take everything that has landed in SOURCE (a folder
of Parquet word-line files) since their last run and keep the counts in STATE
or STORE; run them on a schedule.

INPUT is a Parquet line table (word_lines, number_lines or count_lines layout); OUTPUT must
not exist. The session comes from ``spark-submit`` or, when run directly, a
local session; checkpoints go to ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from tallyspark.plans import jobs
from tallyspark.streaming import jobs as streams


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="python -m tallyspark", description=__doc__.split("\n\n")[0])
    sub = parser.add_subparsers(dest="job", required=True)
    for name in ("most-frequent-word", "token-frequency-file", "unique", "unique-spellings",
                 "number-frequency-file", "parity-values", "top-word-from-counts", "normalize-counts",
                 "unique-from-counts", "average-from-counts"):
        p = sub.add_parser(name)
        p.add_argument("input")
        p.add_argument("output")
    for name in ("stream-word-count", "incremental-word-count"):
        p = sub.add_parser(name)
        p.add_argument("source")
        p.add_argument("state")
    p = sub.add_parser("word-search")
    p.add_argument("word")
    p.add_argument("input")
    p.add_argument("output")
    p = sub.add_parser("largest")
    p.add_argument("input")
    p.add_argument("output")
    p.add_argument("--floor", type=int, default=None, help="start the maximum at this value (0 for the classic job)")
    p = sub.add_parser("average")
    p.add_argument("input")
    p.add_argument("output")
    p.add_argument("--per-distinct", action="store_true", help="divide by the number of distinct spellings")
    p = sub.add_parser("odd-even")
    p.add_argument("input")
    p.add_argument("output")
    p.add_argument("--all", action="store_true", help="keep every occurrence instead of distinct values")
    return parser


# Jobs whose result is a whole table, or rows that can hold every value of a
# class, rather than a one-line answer.
_TABLE_JOBS = {"token-frequency-file", "number-frequency-file", "parity-values", "normalize-counts", "odd-even"}


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"tallyspark {args.job}").getOrCreate()
    if args.job in ("stream-word-count", "incremental-word-count"):
        run_stream = streams.word_count_stream if args.job == "stream-word-count" else streams.incremental_word_count
        run_stream(spark, args.source, args.state)
        print(args.state)
        return 0
    run = {
        "most-frequent-word": lambda: jobs.most_frequent_word_job(spark, args.input, args.output),
        "token-frequency-file": lambda: jobs.token_frequency_file_job(spark, args.input, args.output),
        "word-search": lambda: jobs.word_search_job(spark, args.word, args.input, args.output),
        "largest": lambda: jobs.largest_number_job(spark, args.input, args.output, floor=args.floor),
        "average": lambda: jobs.average_number_job(spark, args.input, args.output, per_distinct=args.per_distinct),
        "unique": lambda: jobs.unique_numbers_job(spark, args.input, args.output),
        "unique-spellings": lambda: jobs.unique_spellings_job(spark, args.input, args.output),
        "number-frequency-file": lambda: jobs.number_frequency_file_job(spark, args.input, args.output),
        "odd-even": lambda: jobs.odd_even_job(spark, args.input, args.output, distinct=not args.all),
        "parity-values": lambda: jobs.parity_values_partitioned_job(spark, args.input, args.output),
        "top-word-from-counts": lambda: jobs.top_word_from_count_files_job(spark, args.input, args.output),
        "normalize-counts": lambda: jobs.count_file_normalize_job(spark, args.input, args.output),
        "unique-from-counts": lambda: jobs.unique_from_count_files_job(spark, args.input, args.output),
        "average-from-counts": lambda: jobs.average_from_count_files_job(spark, args.input, args.output),
    }[args.job]
    result = run()
    if args.job in _TABLE_JOBS:
        # Table outputs stay in the output folder; only answers are printed.
        print(args.output)
        return 0
    for row in result.collect():
        print("\t".join("" if v is None else str(v) for v in row))
    return 0


if __name__ == "__main__":
    sys.exit(main())
