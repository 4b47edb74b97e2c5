"""Column expressions over object paths and monthly file names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Monthly trip files are named yellow_tripdata_YYYY-MM.parquet.
MONTH_FILE_PREFIX = "yellow_tripdata_"
MONTH_FILE_SUFFIX = ".parquet"
MONTH_FILE_PATTERN = r"^yellow_tripdata_(\d{4})-(\d{2})\.parquet$"


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def base_name(path: Column | str) -> Column:
    """Text after the last '/', kept exactly (blanks and case included)."""
    return F.substring_index(_c(path), "/", -1)


def parent_prefix(path: Column | str) -> Column:
    """Everything up to and including the last '/'; empty when there is none."""
    p = _c(path)
    return F.substring(p, F.lit(1), F.length(p) - F.length(F.substring_index(p, "/", -1)))


def is_blank(name: Column | str) -> Column:
    """True for an empty name or one of only white space."""
    return F.regexp_like(_c(name), F.lit(r"^\s*$"))


def month_file_name(year: Column | str, month: Column | str, prefix: str = MONTH_FILE_PREFIX) -> Column:
    """Monthly file name for a year and month: yellow_tripdata_YYYY-MM.parquet."""
    return F.format_string(f"{prefix}%04d-%02d{MONTH_FILE_SUFFIX}", _c(year), _c(month))


def file_month_text(name: Column | str, prefix: str = MONTH_FILE_PREFIX) -> Column:
    """The YYYY-MM that follows the prefix in a file name; NULL if there is none."""
    extracted = F.regexp_extract(_c(name), "^" + prefix + r"(\d{4}-\d{2})", 1)
    return F.when(extracted == F.lit(""), F.lit(None).cast("string")).otherwise(extracted)


def decoded_file_name(metadata_file_name: Column) -> Column:
    """Decode the percent-encoded file name Spark reports in ``_metadata``.

    A literal '+' is protected first, since URL decoding would turn it into a blank.
    """
    return F.url_decode(F.replace(metadata_file_name, F.lit("+"), F.lit("%2B")))
