"""Command line: run a query, write the reports, or load fetched documents.

    python -m rankmart list
    python -m rankmart query longest_top3_streak --tables /data/charts --param start=2021-01-01
    python -m rankmart query rank_changes --tables /data/charts --out /out/rank_changes
    python -m rankmart sql my_report.sql --tables /data/charts --param k=3
    python -m rankmart reports --tables /data/charts --out /out/reports
    python -m rankmart load --tables /data/charts --warehouse /wh [--stream --arrivals /in]
    python -m rankmart load --tables /data/charts --warehouse /wh --saved /saved-json

On a cluster, ``spark-submit`` a script that calls ``rankmart.cli.main()``.
A streaming load keeps its progress under the warehouse, so running the same
command again resumes where the last run stopped.
"""

from __future__ import annotations

import argparse
import inspect

from rankmart.plans import (corrections, documents, estimates, forecasts, history, loading, overlaps,
                            partners, publishers, publishing, quality, reports, streaks, versions, works)
from rankmart.plans.warehouse import Warehouse, apply_documents, base_tables
from rankmart.session import get_session
from rankmart.sources import tables
from rankmart.sources.overview import read_saved_responses
from rankmart.streaming import streaks as stored_streaks
from rankmart.streaming.documents import response_stream, run_document_stream

MODULES = [reports, streaks, history, publishers, quality, estimates, documents, loading,
           publishing, corrections, versions, overlaps, partners, stored_streaks, works, forecasts]
# Helpers with the same signature that return an input, not a result.
NOT_QUERIES = {"responses_stream"}


def available_queries() -> dict:
    """Every public entry point ``name(spark, tables_dir, ...)`` of the query modules."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            sig = inspect.signature(fn)
            params = list(sig.parameters.values())
            if ([p.name for p in params[:2]] == ["spark", "tables_dir"]
                    and all(p.default is not p.empty for p in params[2:])
                    and sig.return_annotation in ("DataFrame", "pyspark.sql.DataFrame")
                    and name not in NOT_QUERIES):
                found[name] = fn
    return found


def _params(pairs: list[str]) -> dict:
    out = {}
    for pair in pairs or []:
        key, _, value = pair.partition("=")
        out[key] = int(value) if value.lstrip("-").isdigit() else value
    return out


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="rankmart", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the queries")
    for command, argument, text in (("query", "name", "run one query"),
                                    ("sql", "file", "run the SQL statement in a file")):
        q = sub.add_parser(command, help=text)
        q.add_argument(argument)
        q.add_argument("--tables", required=True, help="folder of <table>.parquet datasets")
        q.add_argument("--param", action="append", help="name=value, repeatable")
        q.add_argument("--out", help="write the result as Parquet here instead of showing it")
        q.add_argument("--show", type=int, default=20)
    r = sub.add_parser("reports", help="write the five reports as CSV")
    r.add_argument("--tables", required=True)
    r.add_argument("--out", required=True)
    ld = sub.add_parser("load", help="load the fetched documents into a warehouse")
    ld.add_argument("--tables", required=True, help="stored tables and overview_responses")
    ld.add_argument("--warehouse", required=True, help="warehouse root folder")
    ld.add_argument("--stream", action="store_true", help="load as a restartable stream")
    ld.add_argument("--arrivals", help="with --stream: folder where fetch files arrive")
    ld.add_argument("--saved", help="load saved JSON documents from this folder instead")
    ld.add_argument("--start", help="first publication date to load (yyyy-mm-dd)")
    ld.add_argument("--end", help="last publication date to load")
    ld.add_argument("--publish", help="write the loaded tables here, for queries and reports")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in sorted(available_queries()):
            print(name)
        return
    spark = get_session()
    if args.command in ("query", "sql"):
        params = _params(args.param)
        df = (available_queries()[args.name](spark, args.tables, **params) if args.command == "query"
              else publishing.sql_file_report(spark, args.tables, args.file, params))
        if args.out:
            df.write.mode("errorifexists").parquet(args.out)
        else:
            df.show(args.show, truncate=False)
    elif args.command == "reports":
        publishing.report_csv_files(spark, args.tables, args.out).show(truncate=False)
    elif args.command == "load":
        wh = Warehouse(spark, args.warehouse, base_tables(args.tables))
        if args.stream:
            stream = (response_stream(spark, args.arrivals) if args.arrivals
                      else loading.responses_stream(spark, args.tables))
            run_document_stream(stream, wh, wh.path("loads", "stream-checkpoint")) \
                .awaitTermination()
        elif args.saved:
            apply_documents(wh, read_saved_responses(spark, args.saved), start=args.start, end=args.end)
        else:
            apply_documents(wh, tables.responses(spark, args.tables), start=args.start, end=args.end)
        if args.publish:
            wh.publish(args.publish)
        loading.load_summary(wh).show(truncate=False)
