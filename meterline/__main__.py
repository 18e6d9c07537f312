"""Command line: run a job or a load from a shell or ``spark-submit``.

    python -m meterline run trips_on_day --tables /data/trips --output /out/q1
    python -m meterline build fact_fhv_trips --tables /data/trips --full-run
    python -m meterline ingest-csv --csv /in/yellow.csv --dataset yellow \\
        --jdbc-url jdbc:postgresql://db/ny_taxi --table yellow_taxi_data
    python -m meterline backfill --src /landing/fhv --lake /lake --dataset fhv \\
        --first 2019-01 --last 2020-12
    python -m meterline audit --landing /landing --lake /lake --first 2019-01 --last 2020-12
    python -m meterline catch-up --landing /landing --lake /lake --checkpoint /chk/fhv
    python -m meterline ingest-zones --csv /in/taxi_zone_lookup.csv --lake /lake --table zones

Results are written as Parquet with ``--output`` (a folder that must not
exist yet), or a few rows are printed.
"""

from __future__ import annotations

import argparse
import importlib
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from meterline.plans import loads
from meterline.plans.models import MODEL_GRAPH, build_chosen_model
from meterline.schemas import DATASET_SCHEMA, PICKUP_COLUMN, ZONES, with_source_file
from meterline.session import configure
from meterline.streaming.catch_up import catch_up

JOB_MODULES = ("questions", "basics", "models", "reports", "layout")


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every ``run_*`` job of the plans, by name without the prefix."""
    found = {}
    for name in JOB_MODULES:
        module = importlib.import_module(f"meterline.plans.{name}")
        for attr in dir(module):
            fn = getattr(module, attr)
            if attr.startswith("run_") and callable(fn) and getattr(fn, "__module__", "") == module.__name__:
                found[attr[len("run_"):]] = fn
    return found


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="meterline", description="Trip analytics jobs on Spark")
    sub = p.add_subparsers(dest="command", required=True)

    run = sub.add_parser("run", help="run a job over a folder of stored tables")
    run.add_argument("job", help="job name, e.g. trips_on_day")
    run.add_argument("--tables", required=True, help="folder holding <table>.parquet")

    build = sub.add_parser("build", help="build one model and the models it needs")
    build.add_argument("model", choices=sorted(MODEL_GRAPH))
    build.add_argument("--tables", required=True, help="folder holding <table>.parquet")
    build.add_argument("--full-run", action="store_true",
                       help="stage all FHV trips; a test run stages 100 at most")

    ingest = sub.add_parser("ingest-csv", help="load one trip CSV into a database table")
    ingest.add_argument("--csv", required=True)
    ingest.add_argument("--dataset", choices=sorted(DATASET_SCHEMA), required=True)
    ingest.add_argument("--jdbc-url", required=True)
    ingest.add_argument("--table", required=True)
    ingest.add_argument("--batch", type=int, default=100_000)
    ingest.add_argument("--connections", type=int, default=16)
    ingest.add_argument("--with-source-file", action="store_true",
                        help="the file carries a source_file column")

    backfill = sub.add_parser("backfill", help="convert monthly CSV files into the lake")
    backfill.add_argument("--src", required=True)
    backfill.add_argument("--lake", required=True)
    backfill.add_argument("--dataset", choices=sorted(DATASET_SCHEMA), required=True)
    backfill.add_argument("--first", required=True)
    backfill.add_argument("--last", required=True)

    audit = sub.add_parser("audit", help="audit delivered monthly files and load clean months")
    audit.add_argument("--dataset", choices=sorted(DATASET_SCHEMA), default="fhv")
    audit.add_argument("--landing", required=True)
    audit.add_argument("--lake", required=True)
    audit.add_argument("--first", required=True)
    audit.add_argument("--last", required=True)

    catch = sub.add_parser("catch-up", help="load FHV files landed since the last run")
    catch.add_argument("--landing", required=True)
    catch.add_argument("--lake", required=True)
    catch.add_argument("--checkpoint", required=True)
    catch.add_argument("--files-per-batch", type=int, help="at most so many files in a batch; by default their size decides")

    zones = sub.add_parser("ingest-zones", help="load the zone lookup CSV as an external table")
    zones.add_argument("--csv", required=True)
    zones.add_argument("--lake", required=True)
    zones.add_argument("--table", required=True)

    for sp in (run, build, ingest, backfill, audit, catch, zones):
        sp.add_argument("--output", help="write the result as Parquet to this new folder")
        sp.add_argument("--show", type=int, default=20, help="rows to print without --output")
    return p


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> DataFrame:
    args = _parser().parse_args(argv)
    spark = configure(spark or SparkSession.builder.appName(f"meterline {args.command}").getOrCreate())
    if args.command == "run":
        registry = jobs()
        if args.job not in registry:
            raise SystemExit(f"unknown job {args.job!r}; known: {', '.join(sorted(registry))}")
        result = registry[args.job](spark, args.tables)
    elif args.command == "build":
        result = build_chosen_model(spark, args.tables, args.model, is_test_run=not args.full_run)
    elif args.command == "ingest-csv":
        schema = DATASET_SCHEMA[args.dataset]
        schema = with_source_file(schema) if args.with_source_file else schema
        times = [PICKUP_COLUMN[args.dataset], PICKUP_COLUMN[args.dataset].replace("pickup", "dropoff")]
        result = loads.ingest_csv(spark, args.csv, args.jdbc_url, args.table, schema, times,
                                  args.batch, num_partitions=args.connections)
    elif args.command == "backfill":
        result = loads.backfill(spark, args.src, args.lake, args.dataset, args.first, args.last,
                                DATASET_SCHEMA[args.dataset])
    elif args.command == "audit":
        result = loads.audit_backfill(spark, args.landing, args.lake, args.first, args.last,
                                      args.dataset)
    elif args.command == "catch-up":
        result = catch_up(spark, args.landing, args.lake, args.checkpoint,
                          max_files_per_trigger=args.files_per_batch)
    else:
        result = loads.ingest_lookup(spark, args.csv, args.lake, args.table, ZONES)

    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return result


if __name__ == "__main__":
    main()
