"""Command line: ``spark-submit -m tripyard <command> ...`` or ``python -m tripyard <command> ...``.

Commands:

* ``refresh LANDING WAREHOUSE [--incremental]``: load pending landed files into
  the raw table, then rebuild (or extend) the clean table; prints the load report.
* ``views WAREHOUSE ZONES OUTPUT``: compute the fourteen views over the clean
  table and write each as Parquet under OUTPUT/<view name>.
* ``refresh-views LANDING WAREHOUSE ZONES``: load pending and changed files, withdraw repeated
  ones, and bring the stored copies of the views (under WAREHOUSE/views) up to date.
* ``stream-load LANDING WAREHOUSE CHECKPOINT [--poll SECONDS]``: run the
  streaming load; without --poll it drains what has landed and stops.
* ``stream-stores WAREHOUSE ZONES CHECKPOINT [--poll SECONDS]``: keep the
  per-file daily demand, daily revenue and zone-hour stores (under
  WAREHOUSE/stores) current from the load ledger.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from tripyard.operators.zones import zone_dimension
from tripyard.plans.views import view_frames
from tripyard.streaming.aggregates import start_store_refresh
from tripyard.streaming.ingest import start_landing_load
from tripyard.warehouse.demand_store import DemandStore, daily_revenue_store, zone_hour_store
from tripyard.warehouse.refresh import Warehouse, refresh
from tripyard.warehouse.stored_views import refresh_stored_views


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tripyard")
    sub = parser.add_subparsers(dest="command", required=True)
    r = sub.add_parser("refresh")
    r.add_argument("landing")
    r.add_argument("warehouse")
    r.add_argument("--incremental", action="store_true")
    v = sub.add_parser("views")
    v.add_argument("warehouse")
    v.add_argument("zones")
    v.add_argument("output")
    rv = sub.add_parser("refresh-views")
    rv.add_argument("landing")
    rv.add_argument("warehouse")
    rv.add_argument("zones")
    s = sub.add_parser("stream-load")
    s.add_argument("landing")
    s.add_argument("warehouse")
    s.add_argument("checkpoint")
    s.add_argument("--poll", type=int, default=None)
    st = sub.add_parser("stream-stores")
    st.add_argument("warehouse")
    st.add_argument("zones")
    st.add_argument("checkpoint")
    st.add_argument("--poll", type=int, default=None)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"tripyard-{args.command}").getOrCreate()
    if args.command == "refresh":
        report, _ = refresh(spark, args.landing, args.warehouse, incremental=args.incremental)
        report.show(truncate=False)
    elif args.command == "views":
        trips = Warehouse(spark, args.warehouse).clean.read()
        zones = zone_dimension(spark.read.parquet(args.zones))
        for name, df in view_frames(trips, zones).items():
            df.write.mode("overwrite").parquet(f"{args.output.rstrip('/')}/{name}")
    elif args.command == "refresh-views":
        zones = zone_dimension(spark.read.parquet(args.zones))
        for name in refresh_stored_views(Warehouse(spark, args.warehouse.rstrip("/")), args.landing, zones):
            print(name)
    elif args.command == "stream-load":
        raw_root = Warehouse(spark, args.warehouse).raw.root
        if args.poll is None:
            start_landing_load(spark, args.landing, raw_root, args.checkpoint).awaitTermination()
        else:
            start_landing_load(
                spark,
                args.landing,
                raw_root,
                args.checkpoint,
                available_now=False,
                processing_time=f"{args.poll} seconds",
            ).awaitTermination()
    elif args.command == "stream-stores":
        wh = Warehouse(spark, args.warehouse)
        zones = zone_dimension(spark.read.parquet(args.zones))
        base = f"{wh.root}/stores"
        stores = {
            "daily_demand": DemandStore(spark, f"{base}/daily_demand"),
            "daily_revenue": daily_revenue_store(spark, f"{base}/daily_revenue"),
            "zone_hours": zone_hour_store(spark, f"{base}/zone_hours", zones),
        }
        queries = [
            start_store_refresh(
                spark,
                wh.raw.root,
                store,
                f"{args.checkpoint.rstrip('/')}/{name}",
                available_now=args.poll is None,
                processing_time=None if args.poll is None else f"{args.poll} seconds",
            )
            for name, store in stores.items()
        ]
        for q in queries:
            q.awaitTermination()


if __name__ == "__main__":
    main()
