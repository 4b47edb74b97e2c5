"""Which rows differ between two versions of a trip table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.plans.audits import row_hash_chunks, row_hash_inputs
from tripyard.schema import CANONICAL_COLUMNS, SOURCE_COLUMN

ADDED, REMOVED = "added", "removed"


def clean_table_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Distinct rows that two versions hold a different number of times.

    Returns the 20 canonical columns, ``change`` (``added`` where ``after`` holds more, else ``removed``) and ``copies``, by
    how many. So ``before`` plus the added minus the removed rows is ``after``. NULL equals NULL and NaN equals
    NaN; a corrected row shows once as removed and once as added.

    Both versions are first summed up per source file, which moves one small row per file and task. Only files whose
    sums differ are read again and compared row by row.
    """
    versions = before.select(*CANONICAL_COLUMNS, F.lit(-1).alias("_n")).unionByName(after.select(*CANONICAL_COLUMNS, F.lit(1).alias("_n")))
    inputs = row_hash_inputs(versions)
    chunks = [*row_hash_chunks("a", inputs), *row_hash_chunks("b", [F.lit(1), *inputs])]
    names = [f"{seed}{k}" for seed in "ab" for k in range(4)]
    sums = versions.select(SOURCE_COLUMN, "_n", *chunks).groupBy(SOURCE_COLUMN).agg(F.sum("_n").alias("rows"), *[F.sum(F.col("_n") * F.col(c)).alias(c) for c in names])
    differ = F.greatest(*[F.abs(F.col(c)) for c in ["rows", *names]]) > 0
    # One name per landed file.
    files = [r[0] for r in sums.where(differ).select(SOURCE_COLUMN).collect()]
    changed = F.col(SOURCE_COLUMN).isin([f for f in files if f is not None])
    if None in files:
        changed = changed | F.col(SOURCE_COLUMN).isNull()
    rows = versions.where(changed).groupBy(*CANONICAL_COLUMNS).agg(F.sum("_n").alias("n")).where("n <> 0")
    return rows.select(*CANONICAL_COLUMNS, F.when(F.col("n") > 0, ADDED).otherwise(REMOVED).alias("change"), F.abs("n").cast("bigint").alias("copies"))
