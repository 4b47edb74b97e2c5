"""Corrections of files that are already loaded.

The load takes up each file name once. When a landed object changes later, or the same content
arrives again under another name, these jobs mend the raw table and then the clean table. Both
work through the load ledger, whose latest entry for a file decides what readers see. Stores of
``demand_store`` follow the same entries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.functions.files import base_name, parent_prefix
from tripyard.plans.audits import equal_files
from tripyard.sources import filesystem as fsys
from tripyard.sources.listing import LANDING_PREFIX
from tripyard.warehouse.clean import incremental_clean
from tripyard.warehouse.ingest import EMPTY, REPORT_SCHEMA, list_landed, load_files
from tripyard.warehouse.refresh import Warehouse

ENTRY = "source_file string, loaded_at timestamp_ntz, rows bigint"


def _record_without_rows(warehouse: Warehouse, files: list[str]) -> None:
    """Ledger entries that hide the files' rows and keep their names from loading again."""
    if files:
        now = fsys.utc_time()
        warehouse.raw.record_loaded(warehouse.spark.createDataFrame([(f, now, 0) for f in files], ENTRY))


def reload_changed(warehouse: Warehouse, landing: str, update_clean: bool = True) -> DataFrame:
    """Load again the files whose landed object changed after they were loaded.

    Each file's rows are replaced as a whole and its new load time is recorded, so a second run
    reloads nothing. A file that can't be read keeps its rows and is tried again next time; one
    that no longer holds rows loses them. The clean table follows, unless a later correction of the same run
    will see to it. Returns the load report of the changed files.
    """
    spark, raw = warehouse.spark, warehouse.raw
    # One load time per file.
    loaded_at = {r.source_file: r.loaded_at for r in raw.latest_loads().collect()}
    changed = [f for f in list_landed(spark, landing) if f.name in loaded_at and f.modified > loaded_at[f.name]]
    report = load_files(spark, changed, raw) if changed else spark.createDataFrame([], REPORT_SCHEMA)
    _record_without_rows(warehouse, [r.file_name for r in report.where(F.col("status") == EMPTY).collect()])
    if update_clean:
        incremental_clean(raw, warehouse.clean)
    return report


def withdraw_redelivered(warehouse: Warehouse, objects: DataFrame, prefix: str = LANDING_PREFIX) -> DataFrame:
    """Withdraw files that repeat the rows of a file delivered before them.

    ``objects`` lists the landing folder (object_path, updated_at). Of files with equal rows the
    earliest stays; files not listed come last and ties go by name. Returns the withdrawn files:
    (source_file, repeats).
    """
    arrivals = (
        objects.where(parent_prefix("object_path") == F.lit(prefix))
        .groupBy(base_name("object_path").alias("file"))
        .agg(F.min("updated_at").alias("arrived"))
    )
    order = F.struct(F.col("arrived").isNull().alias("unlisted"), "arrived", "file")
    files = equal_files(warehouse.raw.read()).join(arrivals, "file", "left")
    first = files.groupBy("grp").agg(F.min(order)["file"].alias("repeats"))
    # File names only.
    withdrawn = [tuple(r) for r in files.join(first, "grp").where("file <> repeats").select("file", "repeats").collect()]
    _record_without_rows(warehouse, [file for file, _ in withdrawn])
    incremental_clean(warehouse.raw, warehouse.clean)
    return warehouse.spark.createDataFrame(withdrawn, "source_file string, repeats string")
