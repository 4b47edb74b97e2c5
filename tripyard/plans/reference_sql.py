"""DuckDB statements of what the views and reports compute, used to test them.

Each statement runs over the landed tables registered as views under their
table names (landed_trips_v1, landed_trips_v2, taxi_zones). They restate the
results independently of the Spark code: money is summed in integer cents and
rounded with integer half-away-from-zero division, so they agree with the
exact decimal measures of the Spark plans.
"""

# Canonical raw trips of both file versions, then the quality filter.
TRIPS = """
WITH raw AS (
    SELECT CAST(VendorID AS BIGINT) AS VendorID, tpep_pickup_datetime, tpep_dropoff_datetime,
           CAST(passenger_count AS DOUBLE) AS passenger_count, CAST(trip_distance AS DOUBLE) AS trip_distance,
           CAST(RatecodeID AS DOUBLE) AS RatecodeID, store_and_fwd_flag,
           CAST(PULocationID AS BIGINT) AS PULocationID, CAST(DOLocationID AS BIGINT) AS DOLocationID,
           CAST(payment_type AS BIGINT) AS payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
           improvement_surcharge, total_amount, congestion_surcharge, CAST(airport_fee AS DOUBLE) AS airport_fee,
           source_file AS Source_data
    FROM landed_trips_v1
    UNION ALL
    SELECT CAST(VendorID AS BIGINT), tpep_pickup_datetime, tpep_dropoff_datetime,
           CAST(passenger_count AS DOUBLE), CAST(trip_distance AS DOUBLE),
           CAST(RatecodeID AS DOUBLE), store_and_fwd_flag,
           CAST(PULocationID AS BIGINT), CAST(DOLocationID AS BIGINT),
           CAST(payment_type AS BIGINT), fare_amount, extra, mta_tax, tip_amount, tolls_amount,
           improvement_surcharge, total_amount, congestion_surcharge, CAST(Airport_fee AS DOUBLE),
           source_file
    FROM landed_trips_v2
),
clean AS (
    SELECT * FROM raw
    WHERE passenger_count > 0 AND NOT isnan(passenger_count)
      AND trip_distance > 0 AND NOT isnan(trip_distance)
      AND total_amount > 0 AND NOT isnan(total_amount)
      AND payment_type IS NOT NULL AND payment_type <> 6
),
t AS (
    SELECT *,
           CAST(tpep_pickup_datetime AS DATE) AS trip_date,
           CAST(year(tpep_pickup_datetime) AS BIGINT) AS yr,
           CAST(month(tpep_pickup_datetime) AS BIGINT) AS mo,
           CAST(day(tpep_pickup_datetime) AS BIGINT) AS dy,
           CAST(hour(tpep_pickup_datetime) AS BIGINT) AS hr,
           CAST(strftime(tpep_pickup_datetime, '%U') AS BIGINT) AS wk,
           CAST(dayofweek(tpep_pickup_datetime) + 1 AS BIGINT) AS wd,
           CASE WHEN month(tpep_pickup_datetime) IN (12, 1, 2) THEN 'Winter'
                WHEN month(tpep_pickup_datetime) IN (3, 4, 5) THEN 'Spring'
                WHEN month(tpep_pickup_datetime) IN (6, 7, 8) THEN 'Summer'
                WHEN month(tpep_pickup_datetime) IN (9, 10, 11) THEN 'Fall' END AS season,
           CAST(round(fare_amount * 100) AS BIGINT) AS fare_c,
           CAST(round(total_amount * 100) AS BIGINT) AS total_c,
           CAST(round(tip_amount * 100) AS BIGINT) AS tip_c,
           CAST(round(tolls_amount * 100) AS BIGINT) AS tolls_c,
           CAST(round(mta_tax * 100) AS BIGINT) AS mta_c,
           CAST(round(congestion_surcharge * 100) AS BIGINT) AS cong_c,
           CAST(round(airport_fee * 100) AS BIGINT) AS air_c,
           CAST(round(trip_distance * 100) AS BIGINT) AS dist_c,
           date_sub('minute', tpep_pickup_datetime, tpep_dropoff_datetime) AS dur_min
    FROM clean
),
pz AS (SELECT CAST(LocationID AS BIGINT) AS pid, Borough AS pickup_borough, Zone AS pickup_zone FROM taxi_zones),
dz AS (SELECT CAST(LocationID AS BIGINT) AS did, Borough AS dropoff_borough, Zone AS dropoff_zone FROM taxi_zones),
routed AS (
    SELECT t.*, pz.pickup_borough, pz.pickup_zone, dz.dropoff_borough, dz.dropoff_zone
    FROM t JOIN pz ON t.PULocationID = pz.pid JOIN dz ON t.DOLocationID = dz.did
)
"""


def _hu(num: str, den: str) -> str:
    """Integer division rounded half away from zero; NULL for a zero denominator."""
    return f"(CASE WHEN ({den}) = 0 THEN NULL ELSE sign({num}) * ((2 * abs({num}) + ({den})) // (2 * ({den}))) END)"


def _r2_cents(col: str) -> str:
    """Mean of a cents column rounded to 2 places, as dollars."""
    return f"CAST({_hu(f'SUM({col})', f'COUNT({col})')} AS DOUBLE) / 100"


def _sum_cents(col: str) -> str:
    return f"CAST(SUM({col}) AS DOUBLE) / 100"


def _pct(k: str, n: str) -> str:
    return f"CAST({_hu(f'10000 * ({k})', n)} AS DOUBLE) / 100"


DEMAND_OVER_TIME = TRIPS + """
SELECT trip_date, yr AS year, mo AS month, wk AS week, wd AS weekday, COUNT(*) AS total_trips
FROM t GROUP BY ALL ORDER BY trip_date
"""

PEAK_HOURS_BY_ZONE = TRIPS + """
SELECT hr AS pickup_hour, pickup_borough AS Borough, pickup_zone AS Zone, COUNT(*) AS total_trips
FROM t JOIN pz ON t.PULocationID = pz.pid GROUP BY ALL ORDER BY total_trips DESC
"""

POPULAR_PICKUP_DROPOFF = TRIPS + """
SELECT trip_date, yr AS year, mo AS month, wk AS week, wd AS weekday,
       pickup_borough, pickup_zone, dropoff_borough, dropoff_zone, COUNT(*) AS total_trips
FROM routed GROUP BY ALL
"""

AVG_TRIP_DISTANCE_ANALYSIS = TRIPS + """
SELECT trip_date, yr AS year, mo AS month, season, hr AS pickup_hour, pickup_borough, dropoff_borough,
       CAST(SUM(dist_c) AS DOUBLE) / 100 / COUNT(dist_c) AS avg_trip_distance
FROM routed GROUP BY ALL ORDER BY trip_date, pickup_hour
"""

PASSENGER_TRENDS_BY_SEASON = TRIPS + """
SELECT trip_date, yr AS year, mo AS month, season,
       CASE WHEN passenger_count = 1 THEN 'Single Passenger' ELSE 'Multiple Passengers' END AS passenger_category,
       COUNT(*) AS total_trips
FROM t GROUP BY ALL ORDER BY trip_date
"""

TRIP_VOLUME_BY_BOROUGH = TRIPS + """
SELECT trip_date, yr AS year, mo AS month, pickup_borough, dropoff_borough, pickup_zone, dropoff_zone,
       COUNT(*) AS total_trips
FROM routed GROUP BY ALL
"""

TRIP_DURATION_ANALYSIS = TRIPS + f"""
SELECT yr AS year, mo AS month, dy AS day, hr AS hour,
       CAST({_hu('100 * SUM(dur_min)', 'COUNT(dur_min)')} AS DOUBLE) / 100 AS avg_trip_duration_min,
       COUNT(*) AS total_trips
FROM t GROUP BY ALL
"""

HOURLY_DEMAND_BY_WEEKDAY = TRIPS + f"""
SELECT wd AS weekday, hr AS hour, COUNT(*) AS total_trips, COUNT(DISTINCT trip_date) AS active_days,
       {_pct('COUNT(*)', '100 * COUNT(DISTINCT trip_date)')} AS avg_trips_per_day
FROM t GROUP BY ALL
"""

TOP_ROUTES_BY_MONTH = TRIPS + """
, counts AS (
    SELECT yr AS year, mo AS month, pickup_borough, pickup_zone, dropoff_borough, dropoff_zone, COUNT(*) AS total_trips
    FROM routed GROUP BY ALL
), ranked AS (
    SELECT *, RANK() OVER (PARTITION BY year, month ORDER BY total_trips DESC) AS route_rank FROM counts
)
SELECT year, month, pickup_borough, pickup_zone, dropoff_borough, dropoff_zone,
       CAST(route_rank AS BIGINT) AS route_rank, total_trips
FROM ranked WHERE route_rank <= 10
"""

MONTHLY_DEMAND_GROWTH = TRIPS + f"""
, m AS (SELECT yr AS year, mo AS month, COUNT(*) AS total_trips FROM t WHERE tpep_pickup_datetime IS NOT NULL GROUP BY ALL)
SELECT a.year, a.month, a.total_trips, b.total_trips AS prev_year_trips,
       {_pct('a.total_trips - b.total_trips', 'b.total_trips')} AS growth_pct
FROM m a LEFT JOIN m b ON b.year = a.year - 1 AND b.month = a.month
"""

TOTAL_FARE_REVENUE_OVER_TIME = TRIPS + f"""
SELECT trip_date, yr AS year, mo AS month, wk AS week, wd AS weekday,
       {_sum_cents('total_c')} AS total_revenue, {_sum_cents('fare_c')} AS fare_revenue,
       {_sum_cents('tip_c')} AS tip_revenue, {_sum_cents('tolls_c')} AS tolls_revenue,
       {_sum_cents('cong_c')} AS congestion_revenue
FROM t GROUP BY ALL
"""

AVG_FARE_ANALYSIS = TRIPS + f"""
SELECT trip_date, yr AS year, mo AS month, hr AS pickup_hour, pickup_borough, dropoff_borough,
       {_r2_cents('fare_c')} AS avg_fare_per_trip, {_r2_cents('total_c')} AS avg_total_amount_per_trip,
       {_r2_cents('dist_c')} AS avg_trip_distance, COUNT(*) AS total_trips
FROM routed GROUP BY ALL
"""

PAYMENT_TYPE_TRENDS = TRIPS + f"""
, per_code AS (
    SELECT trip_date, yr AS year, mo AS month, wk AS week, payment_type, COUNT(*) AS total_trips FROM t GROUP BY ALL
), with_total AS (
    SELECT *, SUM(total_trips) OVER (PARTITION BY trip_date) AS daily_total_trips FROM per_code
)
SELECT trip_date, year, month, week,
       CASE payment_type WHEN 1 THEN 'Credit Card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No Charge'
                         WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' END AS payment_method,
       total_trips, CAST(daily_total_trips AS BIGINT) AS daily_total_trips,
       {_pct('total_trips', 'daily_total_trips')} AS payment_percentage
FROM with_total
"""

TIPPING_BEHAVIOR_ANALYSIS = TRIPS + f"""
, card AS (
    SELECT *, {_hu('CAST(tip_c AS HUGEINT) * 1000000000000', 'total_c')} AS ratio_z
    FROM routed WHERE payment_type = 1
)
SELECT trip_date, yr AS year, mo AS month, hr AS pickup_hour, pickup_borough, dropoff_borough,
       COUNT(*) AS total_trips, COUNT(*) FILTER (WHERE tip_amount > 0) AS tipped_trips,
       {_pct('COUNT(*) FILTER (WHERE tip_amount > 0)', 'COUNT(*)')} AS tip_frequency_percentage,
       {_r2_cents('tip_c')} AS avg_tip_amount, {_r2_cents('total_c')} AS avg_total_fare,
       {_r2_cents('fare_c')} AS avg_fare,
       CAST({_hu('SUM(ratio_z)', 'COUNT(ratio_z) * 100000000')} AS DOUBLE) / 10000 * 100 AS avg_tip_percentage
FROM card GROUP BY ALL
"""

ADDITIONAL_CHARGES_REVENUE = TRIPS + f"""
, x AS (SELECT *, mta_c + cong_c + air_c AS extra_c FROM t)
SELECT trip_date, yr AS year, mo AS month, COUNT(*) AS total_trips,
       {_sum_cents('mta_c')} AS total_MTA_tax, {_sum_cents('cong_c')} AS total_congestion_surcharge,
       {_sum_cents('air_c')} AS total_airport_fees, {_sum_cents('extra_c')} AS total_additional_revenue,
       {_r2_cents('extra_c')} AS avg_additional_charge_per_trip
FROM x GROUP BY ALL
"""

AIRPORT_TRIPS_ANALYSIS = TRIPS + f"""
SELECT trip_date, yr AS year, mo AS month,
       CASE WHEN pickup_zone = 'JFK Airport' OR dropoff_zone = 'JFK Airport' THEN 'JFK Airport'
            WHEN pickup_zone = 'LaGuardia Airport' OR dropoff_zone = 'LaGuardia Airport' THEN 'LaGuardia Airport'
            WHEN pickup_zone = 'Newark Airport' OR dropoff_zone = 'Newark Airport' THEN 'Newark Airport'
            ELSE 'Other' END AS airport,
       COUNT(*) AS total_trips, {_r2_cents('total_c')} AS avg_fare, {_r2_cents('dist_c')} AS avg_distance
FROM routed
WHERE pickup_zone IN ('JFK Airport', 'LaGuardia Airport', 'Newark Airport')
   OR dropoff_zone IN ('JFK Airport', 'LaGuardia Airport', 'Newark Airport')
GROUP BY ALL
"""

RATE_CODE_ANALYSIS = TRIPS + f"""
SELECT yr AS year, mo AS month, pickup_borough, RatecodeID AS RateCodeID,
       CASE RatecodeID WHEN 1 THEN 'Standard rate' WHEN 2 THEN 'JFK' WHEN 3 THEN 'Newark'
                       WHEN 4 THEN 'Nassau or Westchester' WHEN 5 THEN 'Negotiated fare'
                       WHEN 6 THEN 'Group ride' ELSE 'Unknown' END AS rate_code_description,
       COUNT(*) AS total_trips, {_r2_cents('total_c')} AS avg_fare
FROM t JOIN pz ON t.PULocationID = pz.pid GROUP BY ALL
"""

MONTHLY_BOROUGH_KPIS = TRIPS + f"""
SELECT yr AS year, mo AS month, pickup_borough, COUNT(*) AS total_trips,
       {_sum_cents('total_c')} AS total_revenue, {_r2_cents('fare_c')} AS avg_fare,
       {_r2_cents('dist_c')} AS avg_distance,
       {_pct('COUNT(*) FILTER (WHERE payment_type = 1)', 'COUNT(*)')} AS card_share_pct
FROM t JOIN pz ON t.PULocationID = pz.pid GROUP BY ALL
"""

ZONE_PEAK_HOUR = TRIPS + """
, h AS (
    SELECT pickup_borough AS Borough, pickup_zone AS Zone, hr, COUNT(*) AS n
    FROM t JOIN pz ON t.PULocationID = pz.pid WHERE tpep_pickup_datetime IS NOT NULL GROUP BY ALL
), ranked AS (
    SELECT *, SUM(n) OVER (PARTITION BY Borough, Zone) AS total_trips,
           ROW_NUMBER() OVER (PARTITION BY Borough, Zone ORDER BY n DESC, hr) AS rn
    FROM h
)
SELECT Borough, Zone, CAST(total_trips AS BIGINT) AS total_trips, hr AS peak_hour, n AS peak_trips
FROM ranked WHERE rn = 1
"""

AVERAGE_SPEED_BY_HOUR = TRIPS + """
SELECT hr AS hour, COUNT(*) AS trips,
       (CAST(SUM(dist_c) AS DOUBLE) / 100 * 3600)
       / (CAST(SUM(epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) AS DOUBLE) / 1000000) AS avg_mph
FROM t WHERE tpep_dropoff_datetime > tpep_pickup_datetime GROUP BY ALL
"""

DAILY_DASHBOARD_SUMMARY = TRIPS + f"""
SELECT trip_date, COUNT(*) AS total_trips, {_sum_cents('total_c')} AS total_revenue,
       {_sum_cents('fare_c')} AS fare_revenue, {_sum_cents('tip_c')} AS tip_revenue,
       {_sum_cents('mta_c + cong_c + air_c')} AS additional_revenue,
       CAST({_hu('100 * SUM(dur_min)', 'COUNT(dur_min)')} AS DOUBLE) / 100 AS avg_trip_duration_min
FROM t GROUP BY ALL
"""

ROUTE_DAILY_SUMMARY = TRIPS + f"""
SELECT trip_date, pickup_borough, pickup_zone, dropoff_borough, dropoff_zone, COUNT(*) AS total_trips,
       {_r2_cents('fare_c')} AS avg_fare, {_r2_cents('total_c')} AS avg_total_amount,
       {_r2_cents('dist_c')} AS avg_distance,
       COUNT(*) FILTER (WHERE payment_type = 1) AS card_trips,
       COUNT(*) FILTER (WHERE payment_type = 1 AND tip_amount > 0) AS tipped_card_trips
FROM routed GROUP BY ALL
"""

APPROX_DISTINCT_ROUTES_PER_DAY = TRIPS + """
SELECT trip_date, COUNT(*) AS trips,
       COUNT(DISTINCT (coalesce(PULocationID, -1), coalesce(DOLocationID, -1),
                       PULocationID IS NULL, DOLocationID IS NULL)) AS distinct_routes
FROM t GROUP BY ALL
"""

ENRICH_TRIPS_WITH_ZONES = TRIPS + """
SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, RatecodeID,
       store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax, tip_amount,
       tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, airport_fee, Source_data,
       pickup_borough, pickup_zone, dropoff_borough, dropoff_zone
FROM routed
"""

CLEAN_TRIPS = TRIPS + """
SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, RatecodeID,
       store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax, tip_amount,
       tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, airport_fee, Source_data
FROM clean ORDER BY Source_data
"""

RAW_TRIPS = TRIPS + """
SELECT * FROM raw
"""

CLEAN_RECONCILIATION = TRIPS + """
SELECT r.Source_data, COUNT(*) AS raw_rows,
       COUNT(*) FILTER (WHERE passenger_count > 0 AND NOT isnan(passenger_count)
                          AND trip_distance > 0 AND NOT isnan(trip_distance)
                          AND total_amount > 0 AND NOT isnan(total_amount)
                          AND payment_type IS NOT NULL AND payment_type <> 6) AS clean_rows,
       COUNT(*) - COUNT(*) FILTER (WHERE passenger_count > 0 AND NOT isnan(passenger_count)
                          AND trip_distance > 0 AND NOT isnan(trip_distance)
                          AND total_amount > 0 AND NOT isnan(total_amount)
                          AND payment_type IS NOT NULL AND payment_type <> 6) AS rejected_rows
FROM raw r GROUP BY ALL
"""

QUARANTINE_REJECTED_TRIPS = TRIPS + """
SELECT *, CASE WHEN passenger_count IS NULL OR isnan(passenger_count) OR passenger_count <= 0 THEN 'passenger_count'
               WHEN trip_distance IS NULL OR isnan(trip_distance) OR trip_distance <= 0 THEN 'trip_distance'
               WHEN total_amount IS NULL OR isnan(total_amount) OR total_amount <= 0 THEN 'total_amount'
               WHEN payment_type IS NULL OR payment_type = 6 THEN 'payment_type' END AS reject_reason
FROM raw
WHERE NOT (coalesce(passenger_count > 0 AND NOT isnan(passenger_count), false)
       AND coalesce(trip_distance > 0 AND NOT isnan(trip_distance), false)
       AND coalesce(total_amount > 0 AND NOT isnan(total_amount), false)
       AND coalesce(payment_type <> 6, false))
"""

SOURCE_FILE_QUALITY_REPORT = TRIPS + """
, flagged AS (
    SELECT r.*,
           (r.PULocationID IN (SELECT CAST(LocationID AS BIGINT) FROM taxi_zones)) IS TRUE
           AND (r.DOLocationID IN (SELECT CAST(LocationID AS BIGINT) FROM taxi_zones)) IS TRUE AS zones_known
    FROM raw r
), distinct_rows AS (
    SELECT Source_data, COUNT(*) AS n FROM (SELECT DISTINCT * EXCLUDE (zones_known) FROM flagged) GROUP BY ALL
)
SELECT f.Source_data, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE passenger_count IS NULL) AS null_passenger_count,
       COUNT(*) FILTER (WHERE tpep_dropoff_datetime < tpep_pickup_datetime) AS negative_duration,
       COUNT(*) FILTER (WHERE strftime(tpep_pickup_datetime, '%Y-%m')
                              <> regexp_extract(f.Source_data, '^yellow_tripdata_(\\d{4}-\\d{2})', 1)
                        AND regexp_extract(f.Source_data, '^yellow_tripdata_(\\d{4}-\\d{2})', 1) <> '') AS out_of_month,
       COUNT(*) FILTER (WHERE NOT zones_known) AS unknown_zone,
       COUNT(*) - any_value(d.n) AS repeated_rows
FROM flagged f JOIN distinct_rows d ON d.Source_data IS NOT DISTINCT FROM f.Source_data
GROUP BY f.Source_data
"""

DUPLICATE_TRIP_ROWS = TRIPS + """
SELECT *, COUNT(*) AS copies FROM raw GROUP BY ALL HAVING COUNT(*) > 1
"""

LATE_TRIP_ROWS = TRIPS + """
SELECT Source_data, CAST(year(tpep_pickup_datetime) AS BIGINT) AS pickup_year,
       CAST(month(tpep_pickup_datetime) AS BIGINT) AS pickup_month, COUNT(*) AS rows
FROM raw
WHERE tpep_pickup_datetime IS NOT NULL
  AND regexp_extract(Source_data, '^yellow_tripdata_(\\d{4}-\\d{2})', 1) <> ''
  AND strftime(tpep_pickup_datetime, '%Y-%m') <> regexp_extract(Source_data, '^yellow_tripdata_(\\d{4}-\\d{2})', 1)
GROUP BY ALL
"""

UNMATCHED_ZONE_TRIPS = TRIPS + """
, f AS (
    SELECT yr, mo,
           (PULocationID IN (SELECT CAST(LocationID AS BIGINT) FROM taxi_zones)) IS TRUE AS pu_ok,
           (DOLocationID IN (SELECT CAST(LocationID AS BIGINT) FROM taxi_zones)) IS TRUE AS do_ok
    FROM t
)
SELECT yr AS year, mo AS month, COUNT(*) AS clean_trips,
       COUNT(*) FILTER (WHERE NOT pu_ok) AS unmatched_pickup,
       COUNT(*) FILTER (WHERE NOT do_ok) AS unmatched_dropoff,
       COUNT(*) FILTER (WHERE NOT (pu_ok AND do_ok)) AS unmatched_any
FROM f GROUP BY ALL
"""

ZONE_DIMENSION_AUDIT = """
WITH z AS (SELECT CAST(LocationID AS BIGINT) AS LocationID, Borough, Zone FROM taxi_zones)
SELECT LocationID, 'shared_name' AS issue FROM z a
WHERE (SELECT COUNT(*) FROM z b WHERE b.Borough IS NOT DISTINCT FROM a.Borough
                                  AND b.Zone IS NOT DISTINCT FROM a.Zone) > 1
UNION ALL SELECT LocationID, 'null_borough' FROM z WHERE Borough IS NULL
UNION ALL SELECT LocationID, 'null_zone' FROM z WHERE Zone IS NULL
UNION ALL SELECT LocationID, 'untrimmed_zone' FROM z WHERE regexp_matches(Zone, '^\\s|\\s$')
"""

FARE_COMPONENT_MISMATCH = TRIPS + """
, c AS (
    SELECT Source_data, total_amount,
           CASE WHEN NOT isnan(total_amount) THEN CAST(round(total_amount * 100) AS BIGINT) END AS total_c,
           coalesce(CAST(round(fare_amount * 100) AS BIGINT), 0) + coalesce(CAST(round(extra * 100) AS BIGINT), 0)
           + coalesce(CAST(round(mta_tax * 100) AS BIGINT), 0) + coalesce(CAST(round(tip_amount * 100) AS BIGINT), 0)
           + coalesce(CAST(round(tolls_amount * 100) AS BIGINT), 0)
           + coalesce(CAST(round(improvement_surcharge * 100) AS BIGINT), 0)
           + coalesce(CAST(round(congestion_surcharge * 100) AS BIGINT), 0)
           + coalesce(CAST(round(airport_fee * 100) AS BIGINT), 0) AS charges_c
    FROM raw
)
SELECT Source_data, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE total_c IS NULL OR abs(total_c - charges_c) > 1) AS mismatched
FROM c GROUP BY ALL
"""

REDELIVERED_FILES = TRIPS + """
, rows_text AS (
    SELECT Source_data,
           CAST(ROW(VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, RatecodeID,
                    store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax, tip_amount,
                    tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, airport_fee) AS VARCHAR) AS r
    FROM raw
), files AS (
    SELECT Source_data, list(r ORDER BY r) AS content, COUNT(*) AS rows FROM rows_text GROUP BY Source_data
)
SELECT a.Source_data AS first_file, b.Source_data AS second_file, a.rows
FROM files a JOIN files b ON a.content = b.content AND a.Source_data < b.Source_data
WHERE a.rows > 0
"""

HOLIDAY_DEMAND_EFFECT = TRIPS + """,
daily AS (
    SELECT trip_date, count(*) AS n,
           strftime(trip_date, '%m-%d') IN ('01-01', '06-19', '07-04', '11-11', '12-25')
           OR (wd = 2 AND mo IN (1, 2) AND (dy + 6) // 7 = 3)
           OR (wd = 2 AND mo = 5 AND month(trip_date + 7) = 6)
           OR (wd = 2 AND mo = 9 AND (dy + 6) // 7 = 1)
           OR (wd = 2 AND mo = 10 AND (dy + 6) // 7 = 2)
           OR (wd = 5 AND mo = 11 AND (dy + 6) // 7 = 4) AS holiday
    FROM t WHERE trip_date IS NOT NULL GROUP BY trip_date, mo, dy, wd
),
compared AS (
    SELECT h.trip_date, h.n,
           (SELECT avg(o.n) FROM daily o
            WHERE NOT o.holiday AND date_trunc('month', o.trip_date) = date_trunc('month', h.trip_date)
              AND dayofweek(o.trip_date) = dayofweek(h.trip_date)) AS usual
    FROM daily h WHERE h.holiday
)
SELECT trip_date, n, usual, 100.0 * (n - usual) / usual FROM compared
"""

PEAK_TRIPS_UNDER_WAY = TRIPS + """,
m AS (
    SELECT tpep_pickup_datetime AS b, tpep_dropoff_datetime AS e FROM t WHERE tpep_dropoff_datetime > tpep_pickup_datetime
),
moments AS (
    SELECT b AS moment FROM m
    UNION
    SELECT unnest(generate_series(date_trunc('day', b)::TIMESTAMP, e, INTERVAL 1 DAY)) FROM m
),
counts AS (SELECT moment, count(*) AS n FROM moments JOIN m ON b <= moment AND e > moment GROUP BY moment)
SELECT CAST(moment AS DATE), n, moment FROM counts
QUALIFY row_number() OVER (PARTITION BY CAST(moment AS DATE) ORDER BY n DESC, moment) = 1
"""

PICKUP_WAIT_BY_ZONE = TRIPS + """,
p AS (SELECT PULocationID AS zone, tpep_pickup_datetime AS moment FROM t WHERE tpep_dropoff_datetime > tpep_pickup_datetime AND PULocationID IS NOT NULL),
d AS (SELECT DISTINCT DOLocationID AS zone, tpep_dropoff_datetime AS moment FROM t WHERE tpep_dropoff_datetime > tpep_pickup_datetime),
w AS (
    SELECT p.zone, year(p.moment) AS y, month(p.moment) AS m, date_diff('microsecond', d.moment, p.moment) AS wait
    FROM p ASOF LEFT JOIN d ON p.zone = d.zone AND p.moment >= d.moment
)
SELECT zone, y, m, count(*), count(wait), list_sort(list(wait) FILTER (wait IS NOT NULL))[(count(wait) + 1) // 2] / 60e6
FROM w GROUP BY zone, y, m
"""

SHARED_RIDE_POTENTIAL = TRIPS + """,
s AS (SELECT DISTINCT * EXCLUDE (Source_data) FROM clean WHERE passenger_count = 1 AND tpep_pickup_datetime IS NOT NULL AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL),
o AS (
    SELECT CAST(tpep_pickup_datetime AS DATE) AS day, PULocationID AS a, DOLocationID AS b, tpep_pickup_datetime AS moment,
           row_number() OVER (PARTITION BY day, a, b ORDER BY moment) AS place,
           coalesce(moment - lag(moment) OVER (PARTITION BY day, a, b ORDER BY moment) > INTERVAL 5 MINUTE, true) AS begins
    FROM s
),
r AS (SELECT *, max(CASE WHEN begins THEN place END) OVER (PARTITION BY day, a, b ORDER BY place) AS run FROM o)
SELECT day, count(*), count(*) FILTER ((place - run) % 2 = 1) FROM r GROUP BY day
"""

REVENUE_CUBE = TRIPS + """
SELECT grouping(pickup_borough) = 1, grouping(payment_type) = 1, grouping(yr) = 1, pickup_borough, payment_type, yr, mo,
       count(*), sum(total_c) / 100
FROM t JOIN pz ON PULocationID = pid
GROUP BY GROUPING SETS (
    (pickup_borough, payment_type, yr, mo), (pickup_borough, payment_type), (pickup_borough, yr, mo), (payment_type, yr, mo),
    (pickup_borough), (payment_type), (yr, mo), ()
)
"""
