"""Data-quality audits over raw trips, the zone dimension and the load.

These reports explain why view totals differ from raw counts: rows rejected by
the quality filter, repeated rows and re-delivered files, rows delivered in the
wrong month's file, trips whose zones the views cannot name, and totals that do
not add up to their charges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripyard.functions import calendar as cal
from tripyard.functions.files import file_month_text
from tripyard.functions.measures import MONEY_SCALE, count_if, units
from tripyard.operators.quality import passes_quality
from tripyard.operators.zones import Zones, known_zone
from tripyard.schema import CANONICAL_COLUMNS, CHARGE_COLUMNS, SOURCE_COLUMN, TRIP_COLUMNS

# A total may differ from the sum of its charges by up to one cent.
MISMATCH_TOLERANCE_CENTS = 1


def _pickup_month_text():
    return F.date_format(F.col(cal.PICKUP), "yyyy-MM")


def clean_reconciliation(raw: DataFrame) -> DataFrame:
    """Per source file: raw rows, rows kept and rows rejected by the quality filter."""
    agg = raw.groupBy(SOURCE_COLUMN).agg(
        F.count(F.lit(1)).cast("bigint").alias("raw_rows"),
        count_if(passes_quality()).alias("clean_rows"),
    )
    return agg.select(
        SOURCE_COLUMN, "raw_rows", "clean_rows", (F.col("raw_rows") - F.col("clean_rows")).alias("rejected_rows")
    )


def _with_zone_flags(raw: DataFrame, zones: Zones) -> DataFrame:
    """Add pu_known / do_known via broadcast left joins to the dimension's IDs."""
    pu = known_zone("_pu_id", zones).select("_pu_id", F.lit(True).alias("pu_known"))
    do = known_zone("_do_id", zones).select("_do_id", F.lit(True).alias("do_known"))
    out = raw.join(pu, raw["PULocationID"] == pu["_pu_id"], "left").drop("_pu_id")
    out = out.join(do, out["DOLocationID"] == do["_do_id"], "left").drop("_do_id")
    return out.withColumn("pu_known", F.coalesce("pu_known", F.lit(False))).withColumn(
        "do_known", F.coalesce("do_known", F.lit(False))
    )


def source_file_quality_report(raw: DataFrame, zones: Zones) -> DataFrame:
    """Per source file: counts of the faults the trip views are sensitive to.

    One aggregate over the whole row gives both the per-row fault counts and the
    number of distinct rows, so repeats are counted without a second pass.
    """
    flagged = _with_zone_flags(raw, zones)
    file_month = file_month_text(F.col(SOURCE_COLUMN))
    per_row = flagged.groupBy(*CANONICAL_COLUMNS, "pu_known", "do_known").agg(F.count(F.lit(1)).alias("n"))

    def weighted(cond):
        return F.sum(F.when(F.coalesce(cond, F.lit(False)), F.col("n")).otherwise(F.lit(0))).cast("bigint")

    return per_row.groupBy(SOURCE_COLUMN).agg(
        F.sum("n").cast("bigint").alias("rows"),
        weighted(F.col("passenger_count").isNull()).alias("null_passenger_count"),
        weighted(F.col(cal.DROPOFF) < F.col(cal.PICKUP)).alias("negative_duration"),
        weighted(_pickup_month_text() != file_month).alias("out_of_month"),
        weighted(~(F.col("pu_known") & F.col("do_known"))).alias("unknown_zone"),
        (F.sum("n") - F.count(F.lit(1))).cast("bigint").alias("repeated_rows"),
    )


def duplicate_trip_rows(raw: DataFrame) -> DataFrame:
    """Distinct raw rows occurring more than once, all 20 columns equal, with their count.

    Grouping treats NULL as equal to NULL and NaN as equal to NaN.
    """
    return (
        raw.groupBy(*CANONICAL_COLUMNS)
        .agg(F.count(F.lit(1)).cast("bigint").alias("copies"))
        .where(F.col("copies") > 1)
    )


def late_trip_rows(raw: DataFrame) -> DataFrame:
    """Rows whose pickup month differs from their file's month, per file and pickup month."""
    late = raw.where(F.col(cal.PICKUP).isNotNull() & (_pickup_month_text() != file_month_text(F.col(SOURCE_COLUMN))))
    return late.groupBy(
        SOURCE_COLUMN, cal.year().alias("pickup_year"), cal.month().alias("pickup_month")
    ).agg(F.count(F.lit(1)).cast("bigint").alias("rows"))


def row_hash_chunks(prefix: str, seed_cols) -> list:
    """A 64-bit row hash split into four 16-bit chunks, so per-file sums never overflow."""
    h = F.xxhash64(*seed_cols)
    return [F.shiftrightunsigned(h, 16 * k).bitwiseAND(F.lit(0xFFFF)).alias(f"{prefix}{k}") for k in range(4)]


def row_hash_inputs(raw: DataFrame) -> list:
    """Trip columns with -0.0 read as 0.0, so rows that group together hash alike."""
    doubles = {f.name for f in raw.schema.fields if f.dataType.typeName() == "double"}
    return [
        F.when(F.col(c) == F.lit(0.0), F.lit(0.0)).otherwise(F.col(c)).alias(c) if c in doubles else F.col(c)
        for c in TRIP_COLUMNS
    ]


def file_fingerprints(raw: DataFrame) -> DataFrame:
    """Order-independent fingerprint of each file's row multiset, in one pass.

    The sum of a 64-bit row hash (kept exactly as sums of 16-bit chunks) and
    the row count are equal for files with equal row multisets; files that only
    share a fingerprint by chance are told apart by the row-by-row check. It is
    a per-file aggregate, combined map-side, so only one small row per file and
    task is shuffled.
    """
    hashed = raw.select(SOURCE_COLUMN, *row_hash_chunks("h", row_hash_inputs(raw)))
    sums = [F.sum(f"h{k}").alias(f"h{k}") for k in range(4)]
    return hashed.groupBy(SOURCE_COLUMN).agg(F.count(F.lit(1)).alias("rows"), *sums)


FINGERPRINT = ["rows"] + [f"h{k}" for k in range(4)]


def _equal_contents(raw: DataFrame, pairs: list[tuple[str, str]]) -> set[str]:
    """Files of (file, representative) pairs whose row multisets equal the representative's."""
    spark = raw.sparkSession
    names = sorted({n for pair in pairs for n in pair})
    content = (
        raw.where(F.col(SOURCE_COLUMN).isin(names))
        .groupBy(SOURCE_COLUMN, *TRIP_COLUMNS)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    members = spark.createDataFrame(pairs, f"{SOURCE_COLUMN} string, rep string")
    left = content.join(F.broadcast(members), SOURCE_COLUMN)
    right = content.select(
        F.col(SOURCE_COLUMN).alias("rep_file"), *[F.col(c).alias(f"r_{c}") for c in TRIP_COLUMNS], F.col("n").alias("rep_n")
    )
    cond = [left["rep"] == right["rep_file"], left["n"] == right["rep_n"]] + [
        left[c].eqNullSafe(right[f"r_{c}"]) for c in TRIP_COLUMNS
    ]
    matched = left.join(right, cond, "inner").groupBy(SOURCE_COLUMN).agg(F.count(F.lit(1)).alias("matched"))
    distinct = content.groupBy(SOURCE_COLUMN).agg(F.count(F.lit(1)).alias("groups"))
    same = distinct.join(matched, SOURCE_COLUMN).where(F.col("groups") == F.col("matched"))
    return {r[0] for r in same.select(SOURCE_COLUMN).collect()}


def equal_files(raw: DataFrame) -> DataFrame:
    """(grp, file, rows): nonempty files whose row multisets (Source_data aside) equal another's.

    One pass fingerprints every file. Only files sharing a fingerprint are then
    read again and verified row by row (a null-safe join of their (row, count)
    groups) against one representative of their group, so a hash collision can
    never report a pair, and the verification reads each candidate file once
    however many copies exist. A file that fails against its representative is
    regrouped with the other failures. File names (one per landed file) are the
    only values gathered on the driver.
    """
    spark = raw.sparkSession
    fp = file_fingerprints(raw).where(F.col("rows") > 0)
    shared = fp.join(fp.groupBy(*FINGERPRINT).agg(F.count(F.lit(1)).alias("copies")), FINGERPRINT).where(
        F.col("copies") > 1
    )
    pending = [(r[SOURCE_COLUMN], tuple(r[k] for k in FINGERPRINT)) for r in shared.collect()]
    groups: list[tuple[list[str], int]] = []
    while pending:
        by_print: dict[tuple, list[str]] = {}
        for name, key in pending:
            by_print.setdefault(key, []).append(name)
        pairs = []
        for names in by_print.values():
            names.sort()
            pairs += [(n, names[0]) for n in names[1:]]
        if not pairs:
            break
        equal = _equal_contents(raw, pairs)
        failed = []
        for key, names in by_print.items():
            same = [names[0]] + [n for n in names[1:] if n in equal]
            if len(same) > 1:
                groups.append((same, key[0]))
            failed += [(n, key) for n in names[1:] if n not in equal]
        pending = failed
    rows = [(g, name, size) for g, (names, size) in enumerate(groups) for name in names]
    return spark.createDataFrame(rows, "grp int, file string, rows bigint")


def redelivered_files(raw: DataFrame) -> DataFrame:
    """Unordered pairs of nonempty files with equal rows, and how many rows each holds."""
    members = equal_files(raw)
    a = members.select("grp", F.col("file").alias("first_file"), "rows")
    b = members.select(F.col("grp").alias("grp_b"), F.col("file").alias("second_file"))
    return a.join(b, (a["grp"] == b["grp_b"]) & (a["first_file"] < b["second_file"])).select(
        "first_file", "second_file", "rows"
    )


def unmatched_zone_trips(clean: DataFrame, zones: Zones) -> DataFrame:
    """Per pickup year and month, clean trips the zone joins of the views would drop."""
    flagged = _with_zone_flags(clean, zones)
    return flagged.groupBy(cal.year().alias("year"), cal.month().alias("month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("clean_trips"),
        count_if(~F.col("pu_known")).alias("unmatched_pickup"),
        count_if(~F.col("do_known")).alias("unmatched_dropoff"),
        count_if(~(F.col("pu_known") & F.col("do_known"))).alias("unmatched_any"),
    )


def zone_dimension_audit(zones: DataFrame) -> DataFrame:
    """Zone rows whose names would merge, vanish or split groups in the views.

    Issues: shared_name (another ID has the same Borough and Zone, NULL matching
    NULL), null_borough, null_zone, untrimmed_zone (Zone starts or ends with
    white space). One row per ID and issue.
    """
    z = zones.select(F.col("LocationID").cast("bigint").alias("LocationID"), "Borough", "Zone")
    shared = z.select(
        "LocationID", F.count(F.lit(1)).over(Window.partitionBy("Borough", "Zone")).alias("_same")
    )
    issues = [
        shared.where(F.col("_same") > 1).select("LocationID", F.lit("shared_name").alias("issue")),
        z.where(F.col("Borough").isNull()).select("LocationID", F.lit("null_borough").alias("issue")),
        z.where(F.col("Zone").isNull()).select("LocationID", F.lit("null_zone").alias("issue")),
        z.where(F.regexp_like(F.col("Zone"), F.lit(r"^\s|\s$"))).select(
            "LocationID", F.lit("untrimmed_zone").alias("issue")
        ),
    ]
    out = issues[0]
    for part in issues[1:]:
        out = out.unionByName(part)
    return out


def fare_component_mismatch(raw: DataFrame, tolerance_cents: int = MISMATCH_TOLERANCE_CENTS) -> DataFrame:
    """Per source file, rows whose amount paid differs from the sum of its charges.

    A NULL charge counts as 0; a NULL or NaN total always mismatches. The
    comparison is exact on the stored decimals.
    """
    charges = None
    for c in CHARGE_COLUMNS:
        term = F.coalesce(units(c), F.lit(0).cast("bigint"))
        charges = term if charges is None else charges + term
    total = units("total_amount")
    mismatch = total.isNull() | (F.abs(total - charges) > F.lit(tolerance_cents * 10 ** (MONEY_SCALE - 2)))
    return raw.groupBy(SOURCE_COLUMN).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        count_if(mismatch).alias("mismatched"),
    )


def load_audit(raw: DataFrame) -> DataFrame:
    """Rows per source file and the table's total on every row.

    The total is a window over the per-file counts (one row per file), never
    over trip rows.
    """
    per_file = raw.groupBy(SOURCE_COLUMN).agg(F.count(F.lit(1)).cast("bigint").alias("file_rows"))
    total = F.sum("file_rows").over(Window.partitionBy(F.lit(1))).cast("bigint")
    return per_file.select(SOURCE_COLUMN, "file_rows", total.alias("total_rows"))
