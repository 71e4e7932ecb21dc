"""Command-line runner: ``python -m recordkit <job> --data-dir DIR [--param K=V ...] [--out PATH]``.

Runs one named job over the tables in ``DIR`` and either writes its result (Parquet, CSV or JSON
lines) to ``PATH`` or prints the first rows. ``--param`` passes keyword arguments to the job, for
example ``--param method=inc --param pull_date=2025-02-15`` for ``index-load``. Use it with
``spark-submit`` on a cluster; the session must have ``spark.checkpoint.dir`` on shared storage for
jobs that store tables.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from recordkit.plans import complaints, deaths, index, users
from recordkit.session import build_session

JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "complaints-ingest": complaints.ingest,
    "complaints-clean": complaints.clean,
    "complaints-listing": complaints.listing,
    "complaints-summary-by-year": complaints.summary_by_year,
    "complaints-year-counts": complaints.year_counts_clean,
    "complaints-quality": complaints.quality_checks,
    "complaints-profile": complaints.profile_columns_stages,
    "complaints-missing": complaints.missing_share_raw,
    "complaints-quarantine": complaints.quarantine_invalid,
    "complaints-dedupe": complaints.dedupe_exact,
    "complaints-export-jsonl": complaints.export_jsonl,
    "complaints-late-rows": complaints.late_rows_by_year,
    "deaths-store": deaths.clean_store,
    "deaths-query": deaths.query_records,
    "deaths-export-csv": deaths.export_csv,
    "deaths-export-jsonl": deaths.export_jsonl,
    "deaths-top-causes": deaths.top_causes_per_year,
    "users-insert": users.insert_validated,
    "users-stats": users.stats,
    "index-init": index.initialize,
    "index-load": index.load_by_method,
    "index-load-append": index.load_append,
    "index-load-trunc": index.load_truncate,
    "index-load-inc": index.load_upsert,
    "index-compare": index.compare_load_methods,
    "index-show": index.table_ordered,
    "index-diff": index.vintage_diff_releases,
    "index-replay": index.replay_pull_log,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="recordkit", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("--data-dir", required=True, help="folder holding <table>.parquet inputs")
    parser.add_argument("--out", help="write the result here instead of printing it")
    parser.add_argument("--format", choices=["parquet", "csv", "json"], default="parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--checkpoint-dir", help="shared folder for checkpoints and stored tables")
    parser.add_argument("--param", action="append", default=[], metavar="KEY=VALUE",
                        help="keyword argument for the job (repeatable)")
    args = parser.parse_args(argv)
    params = {}
    for item in args.param:
        key, sep, value = item.partition("=")
        if not sep or not key:
            parser.error(f"--param expects KEY=VALUE, got {item!r}")
        params[key] = value

    spark = build_session(checkpoint_dir=args.checkpoint_dir)
    result = JOBS[args.job](spark, args.data_dir, **params)
    if args.out:
        writer = result.write.mode("errorifexists")
        if args.format == "csv":
            writer.option("header", "true").csv(args.out)
        elif args.format == "json":
            writer.option("ignoreNullFields", "false").json(args.out)
        else:
            writer.parquet(args.out)
    else:
        result.show(args.show, truncate=False)
