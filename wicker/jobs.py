"""Command-line entry point: run one batch or streaming job with its paths as parameters.

    spark-submit --py-files wicker.zip -m wicker.jobs word-count --input IN --output OUT
    python -m wicker.jobs order-max --input IN --output OUT --quarantine Q

Each job reads its input, publishes a new version of each output folder and prints the published
paths as one JSON object. Keyed-table jobs keep their tables as versioned folders; a table that
has no version yet can be seeded from a multi-table cell dump (``--seed-cells`` with ``tbl``,
``row_key``, ``family``, ``qualifier``, ``value``, ``version`` columns).

Session settings come from ``spark-submit`` or ``--conf key=value``; ``spark.checkpoint.dir``
must name a shared folder on a cluster.
"""

from __future__ import annotations

import argparse
import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wicker.ml import ages
from wicker.plans import baskets, call_lookups, call_patterns, calls, friend_structure, friends, keyed_tables, orders, quality, traffic, words
from wicker.session import build_session
from wicker.sources.keyed_store import KeyedTable, seed_from_cells
from wicker.sources.text_folder import run_text_folder_read_job
from wicker.streaming import jobs as streams
from wicker.streaming import sessions, windows


def _seed(spark: SparkSession, args: argparse.Namespace, table: str | None) -> DataFrame | None:
    if not getattr(args, "seed_cells", None):
        return None
    dump = spark.read.parquet(args.seed_cells)
    return dump if table is None else seed_from_cells(dump, table)


def _paths(*paths) -> dict:
    return {"published": [p for p in paths if isinstance(p, str)]}


def _run(spark: SparkSession, args: argparse.Namespace) -> dict:
    job = args.job
    if job == "word-count":
        return _paths(words.run_word_count_job(spark, args.input, args.output))
    if job == "word-count-to-table":
        return _paths(words.run_word_count_to_table_job(spark, args.input, args.table, _seed(spark, args, "wordcount")))
    if job == "traffic-totals":
        return _paths(*traffic.run_traffic_totals_job(spark, args.input, args.output, args.quarantine))
    if job == "order-max":
        return _paths(*orders.run_order_max_job(spark, args.input, args.output, args.quarantine))
    if job == "shared-friend-pairs":
        return _paths(*friends.run_shared_friend_pairs_job(spark, args.input, args.output, args.quarantine))
    if job == "common-friends":
        return _paths(*friends.run_common_friends_job(spark, args.input, args.output, args.quarantine))
    if job == "people-table-load":
        return _paths(*keyed_tables.run_people_table_load_job(spark, args.input, args.table, args.report, _seed(spark, args, "human")))
    if job == "family-copy":
        dump = spark.read.parquet(args.seed_cells) if args.seed_cells else None
        return _paths(keyed_tables.run_family_copy_job(
            spark, args.source, args.target, args.family,
            seed_from_cells(dump, args.source_table) if dump is not None else None,
            seed_from_cells(dump, args.target_table) if dump is not None else None,
        ))
    if job in ("cell-puts", "cell-columns-delete", "cell-rows-delete"):
        run = {
            "cell-puts": keyed_tables.run_cell_puts_job,
            "cell-columns-delete": keyed_tables.run_cell_columns_delete_job,
            "cell-rows-delete": keyed_tables.run_cell_rows_delete_job,
        }[job]
        return _paths(run(spark, args.log, args.table, args.name, _seed(spark, args, args.name)))
    if job == "cell-change-log-apply":
        return _paths(keyed_tables.run_cell_change_log_apply_job(spark, args.log, args.tables, _seed(spark, args, None)))
    if job == "average-age":
        cells = KeyedTable(args.table).read(spark, _seed(spark, args, "person"))
        path, skipped = keyed_tables.run_average_age_job(spark, cells, args.output)
        return {"published": [path], "skipped_ages": skipped}
    if job == "call-records-index":
        return _paths(*calls.run_call_records_index_job(spark, args.input, args.table, args.quarantine, args.zone))
    if job == "call-area":
        return _paths(call_lookups.run_call_area_job(spark, args.table, args.output))
    if job == "friend-reach":
        return _paths(*friend_structure.run_friend_reach_job(spark, args.input, args.output, args.report))
    if job == "latest-call-lookup":
        return _paths(call_patterns.run_latest_call_lookup_job(spark, args.table, args.flows, args.output))
    if job == "products-bought-together":
        return _paths(baskets.run_products_bought_together_job(spark, args.input, args.output))
    if job == "call-report-export":
        return _paths(calls.run_call_report_export_job(spark, args.tables, args.output))
    if job == "malformed-line-report":
        return _paths(quality.run_malformed_line_report_job(spark, args.tables, args.output))
    if job == "text-folder-read":
        return _paths(run_text_folder_read_job(spark, args.input, args.output))
    if job == "age-imputation":
        cells = KeyedTable(args.table).read(spark, _seed(spark, args, "human"))
        return _paths(*ages.run_age_imputation_job(cells, args.output, args.report))
    if job == "stream-cell-changes":
        query = streams.cell_changes_stream(
            spark, args.source, args.output, args.checkpoint, files_per_batch=args.files_per_batch, seed=_seed(spark, args, None)
        )
        return {"output": args.output, "triggers": len(query.recentProgress)}
    streaming: dict[str, Callable] = {
        "stream-word-count": streams.word_count_stream,
        "stream-traffic-totals": streams.traffic_totals_stream,
        "stream-order-max": streams.order_max_stream,
        "stream-call-ingest": streams.call_ingest_stream,
        "stream-windowed-calls": windows.windowed_call_counts_stream,
        "stream-call-sessions": sessions.call_sessions_stream,
    }
    query = streaming[job](spark, args.source, args.output, args.checkpoint, files_per_batch=args.files_per_batch)
    return {"output": args.output, "triggers": len(query.recentProgress)}


def parser() -> argparse.ArgumentParser:
    top = argparse.ArgumentParser(prog="python -m wicker.jobs", description="Run one wicker job.")
    top.add_argument("--master", help="Spark master, when not launched by spark-submit")
    top.add_argument("--conf", action="append", default=[], metavar="KEY=VALUE", help="extra session setting")
    sub = top.add_subparsers(dest="job", required=True)

    def job(command: str, *options: str, defaults: dict | None = None) -> argparse.ArgumentParser:
        """A subcommand whose options are required unless ``defaults`` gives them a value."""
        defaults = defaults or {}
        p = sub.add_parser(command)
        for option in options:
            p.add_argument(f"--{option}", required=option not in defaults, default=defaults.get(option))
        return p

    job("word-count", "input", "output")
    job("word-count-to-table", "input", "table", "seed-cells", defaults={"seed-cells": None})
    for name in ("traffic-totals", "order-max", "shared-friend-pairs", "common-friends"):
        job(name, "input", "output", "quarantine")
    job("people-table-load", "input", "table", "report", "seed-cells", defaults={"seed-cells": None})
    job("family-copy", "source", "target", "family", "seed-cells", "source-table", "target-table",
        defaults={"family": "cf", "seed-cells": None, "source-table": "student", "target-table": "new_student"})
    for name in ("cell-puts", "cell-columns-delete", "cell-rows-delete"):
        job(name, "log", "table", "name", "seed-cells", defaults={"name": "student", "seed-cells": None})
    job("cell-change-log-apply", "log", "tables", "seed-cells", defaults={"seed-cells": None})
    job("average-age", "table", "output", "seed-cells", defaults={"seed-cells": None})
    job("call-records-index", "input", "table", "quarantine", "zone", defaults={"zone": "UTC"})
    job("text-folder-read", "input", "output")
    job("age-imputation", "table", "output", "report", "seed-cells", defaults={"seed-cells": None})
    job("call-area", "table", "output")
    job("friend-reach", "input", "output", "report")
    job("latest-call-lookup", "table", "flows", "output")
    job("products-bought-together", "input", "output")
    job("call-report-export", "tables", "output")
    job("malformed-line-report", "tables", "output")
    for name in ("stream-word-count", "stream-traffic-totals", "stream-order-max", "stream-call-ingest",
                 "stream-cell-changes", "stream-windowed-calls", "stream-call-sessions"):
        p = job(name, "source", "output", "checkpoint")
        p.add_argument("--files-per-batch", type=int, default=None)
        if name == "stream-cell-changes":
            p.add_argument("--seed-cells", default=None)
    return top


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> dict:
    """Parse ``argv``, run the job (in ``spark`` when given) and print the result as JSON."""
    args = parser().parse_args(argv)
    if spark is None:
        conf = dict(item.split("=", 1) for item in args.conf)
        spark = build_session(f"wicker-{args.job}", args.master, conf)
    result = _run(spark, args)
    print(json.dumps(result))
    return result


if __name__ == "__main__":
    main()
