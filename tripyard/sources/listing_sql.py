"""DuckDB statements of the landing-listing reports, used to test them.

They run over landing_objects and load_ledger registered as views under
those names.
"""

# Objects directly under the landing prefix, with their base names.
_DIRECT = """
WITH objects AS (
    SELECT object_path, size_bytes, updated_at, regexp_extract(object_path, '[^/]*$') AS file_name
    FROM landing_objects
),
direct AS (
    SELECT * FROM objects WHERE object_path = 'landing/' || file_name
)
"""

LANDING_FILE_NAMES = """
SELECT DISTINCT regexp_extract(object_path, '[^/]*$') AS file_name
FROM landing_objects
WHERE NOT regexp_matches(regexp_extract(object_path, '[^/]*$'), '^\\s*$')
"""

PENDING_FILES = _DIRECT + """
SELECT DISTINCT d.file_name
FROM direct d
WHERE d.file_name LIKE '%.parquet'
  AND NOT EXISTS (SELECT 1 FROM load_ledger l WHERE l.source_file = d.file_name)
"""

MISSING_MONTHS = _DIRECT + """
, expected AS (
    SELECT printf('yellow_tripdata_%04d-%02d.parquet', y, m) AS file_name,
           CAST(y AS BIGINT) AS year, CAST(m AS BIGINT) AS month
    FROM range(2021, 2025) AS years(y), range(1, 13) AS months(m)
)
SELECT e.* FROM expected e WHERE NOT EXISTS (SELECT 1 FROM direct d WHERE d.file_name = e.file_name)
"""

FILE_ARRIVAL_LAG = _DIRECT + """
SELECT file_name, size_bytes,
       CAST(datediff('day',
                     CAST(make_date(CAST(substr(file_name, 17, 4) AS INT), CAST(substr(file_name, 22, 2) AS INT), 1)
                          + INTERVAL 1 MONTH AS DATE),
                     CAST(updated_at AS DATE)) AS BIGINT) AS lag_days
FROM direct
WHERE regexp_matches(file_name, '^yellow_tripdata_\\d{4}-\\d{2}\\.parquet$')
"""

FILES_CHANGED_AFTER_LOAD = """
SELECT l.source_file AS file_name, l.loaded_at, o.updated_at, o.size_bytes
FROM load_ledger l JOIN landing_objects o ON o.object_path = 'landing/' || l.source_file
WHERE o.updated_at > l.loaded_at
"""
