"""Plain SQL statements of what each warehouse query returns.

They are written independently of the DataFrame code, with joins and
aggregates where the DataFrame code uses semi-joins and windows, and serve as
an executable specification: the tests run them on an embedded SQL engine
(DuckDB) over the same Parquet tables, registered as views under their table
names, and compare the answers with the Spark jobs. Each statement is the
shared model CTEs (`MODEL_CTES`) followed by its own SELECT.
"""

from __future__ import annotations

from tripyard.schemas import RAW_COLUMNS, RAW_TABLES

# Staged feeds, their union, cleaning, the fact and the monthly mart.
MODEL_CTES = """
stage_green AS (
  SELECT 'green' AS taxi_type,
    CAST(VendorID AS INTEGER) AS vendor_id,
    CAST(RatecodeID AS INTEGER) AS rate_code_id,
    CAST(PULocationID AS INTEGER) AS pickup_location_id,
    CAST(DOLocationID AS INTEGER) AS dropoff_location_id,
    lpep_pickup_datetime AS pickup_datetime,
    lpep_dropoff_datetime AS dropoff_datetime,
    store_and_fwd_flag,
    CAST(passenger_count AS INTEGER) AS passenger_count,
    CAST(trip_distance AS DECIMAL(18,3)) AS trip_distance,
    CAST(trip_type AS INTEGER) AS trip_type,
    CAST(fare_amount AS DECIMAL(18,3)) AS fare_amount,
    CAST(extra AS DECIMAL(18,3)) AS extra,
    CAST(mta_tax AS DECIMAL(18,3)) AS mta_tax,
    CAST(tip_amount AS DECIMAL(18,3)) AS tip_amount,
    CAST(tolls_amount AS DECIMAL(18,3)) AS tolls_amount,
    CAST(ehail_fee AS DECIMAL(18,3)) AS ehail_fee,
    CAST(improvement_surcharge AS DECIMAL(18,3)) AS improvement_surcharge,
    CAST(total_amount AS DECIMAL(18,3)) AS total_amount,
    CAST(payment_type AS INTEGER) AS payment_type
  FROM green_tripdata
  WHERE VendorID IS NOT NULL
),
stage_yellow AS (
  SELECT 'yellow' AS taxi_type,
    CAST(VendorID AS INTEGER) AS vendor_id,
    CAST(RatecodeID AS INTEGER) AS rate_code_id,
    CAST(PULocationID AS INTEGER) AS pickup_location_id,
    CAST(DOLocationID AS INTEGER) AS dropoff_location_id,
    tpep_pickup_datetime AS pickup_datetime,
    tpep_dropoff_datetime AS dropoff_datetime,
    store_and_fwd_flag,
    CAST(passenger_count AS INTEGER) AS passenger_count,
    CAST(trip_distance AS DECIMAL(18,3)) AS trip_distance,
    CAST(1 AS INTEGER) AS trip_type,
    CAST(fare_amount AS DECIMAL(18,3)) AS fare_amount,
    CAST(extra AS DECIMAL(18,3)) AS extra,
    CAST(mta_tax AS DECIMAL(18,3)) AS mta_tax,
    CAST(tip_amount AS DECIMAL(18,3)) AS tip_amount,
    CAST(tolls_amount AS DECIMAL(18,3)) AS tolls_amount,
    CAST(improvement_surcharge AS DECIMAL(18,3)) AS improvement_surcharge,
    CAST(total_amount AS DECIMAL(18,3)) AS total_amount,
    CAST(payment_type AS INTEGER) AS payment_type,
    CAST(0 AS INTEGER) AS ehail_fee
  FROM yellow_tripdata
  WHERE VendorID IS NOT NULL
),
stage_fhv AS (
  SELECT 'fhv' AS taxi_type,
    dispatching_base_num,
    pickup_datetime,
    dropOff_datetime AS dropoff_datetime,
    CAST(PUlocationID AS INTEGER) AS pickup_location_id,
    CAST(DOlocationID AS INTEGER) AS dropoff_location_id,
    CAST(SR_Flag AS VARCHAR) AS sr_flag,
    Affiliated_base_number AS affiliated_base_number
  FROM fhv_tripdata
  WHERE dispatching_base_num IS NOT NULL
),
union_trips AS (
  SELECT taxi_type, vendor_id, rate_code_id, pickup_location_id, dropoff_location_id,
    pickup_datetime, dropoff_datetime, store_and_fwd_flag, passenger_count, trip_distance,
    trip_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, ehail_fee,
    improvement_surcharge, total_amount, payment_type
  FROM stage_green
  UNION ALL
  SELECT taxi_type, vendor_id, rate_code_id, pickup_location_id, dropoff_location_id,
    pickup_datetime, dropoff_datetime, store_and_fwd_flag, passenger_count, trip_distance,
    trip_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
    CAST(ehail_fee AS DECIMAL(18,3)), improvement_surcharge, total_amount, payment_type
  FROM stage_yellow
),
union_trips_positional AS (
  SELECT * FROM stage_green
  UNION ALL
  SELECT taxi_type, vendor_id, rate_code_id, pickup_location_id, dropoff_location_id,
    pickup_datetime, dropoff_datetime, store_and_fwd_flag, passenger_count, trip_distance,
    trip_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
    improvement_surcharge AS ehail_fee,
    total_amount AS improvement_surcharge,
    CAST(payment_type AS DECIMAL(18,3)) AS total_amount,
    ehail_fee AS payment_type
  FROM stage_yellow
),
fare_signs AS (
  SELECT vendor_id, pickup_datetime, pickup_location_id, taxi_type,
    max(CASE WHEN fare_amount > 0 THEN 1 ELSE 0 END) AS has_positive,
    max(CASE WHEN fare_amount < 0 THEN 1 ELSE 0 END) AS has_negative
  FROM union_trips
  GROUP BY vendor_id, pickup_datetime, pickup_location_id, taxi_type
),
not_voided AS (
  SELECT u.*
  FROM union_trips u
  JOIN fare_signs s
    ON u.vendor_id IS NOT DISTINCT FROM s.vendor_id
   AND u.pickup_datetime IS NOT DISTINCT FROM s.pickup_datetime
   AND u.pickup_location_id IS NOT DISTINCT FROM s.pickup_location_id
   AND u.taxi_type IS NOT DISTINCT FROM s.taxi_type
  WHERE NOT (s.has_positive = 1 AND s.has_negative = 1)
),
earliest AS (
  SELECT vendor_id, pickup_datetime, pickup_location_id, taxi_type,
    min(dropoff_datetime) AS keep_dropoff_datetime
  FROM not_voided
  GROUP BY vendor_id, pickup_datetime, pickup_location_id, taxi_type
),
kept AS (
  SELECT n.*
  FROM not_voided n
  JOIN earliest e
    ON n.vendor_id IS NOT DISTINCT FROM e.vendor_id
   AND n.pickup_datetime IS NOT DISTINCT FROM e.pickup_datetime
   AND n.pickup_location_id IS NOT DISTINCT FROM e.pickup_location_id
   AND n.taxi_type IS NOT DISTINCT FROM e.taxi_type
   AND n.dropoff_datetime = e.keep_dropoff_datetime
),
clean_trips AS (
  SELECT
    md5(coalesce(CAST(k.vendor_id AS VARCHAR), '') || '|'
        || coalesce(strftime(k.pickup_datetime, '%Y-%m-%d %H:%M:%S'), '') || '|'
        || coalesce(CAST(k.pickup_location_id AS VARCHAR), '') || '|'
        || coalesce(k.taxi_type, '')) AS trip_id,
    k.vendor_id, k.taxi_type, k.rate_code_id, k.pickup_location_id, k.dropoff_location_id,
    k.pickup_datetime, k.dropoff_datetime, k.store_and_fwd_flag, k.passenger_count,
    k.trip_distance, k.trip_type, k.fare_amount, k.extra, k.mta_tax, k.tip_amount,
    k.tolls_amount, k.ehail_fee, k.improvement_surcharge, k.total_amount,
    coalesce(k.payment_type, 0) AS payment_type,
    coalesce(p.description, 'Unknown') AS payment_type_description
  FROM kept k
  LEFT JOIN payment_type_lookup p ON coalesce(k.payment_type, 0) = p.payment_type
),
fact_trips AS (
  SELECT c.trip_id, c.vendor_id, c.taxi_type, c.rate_code_id,
    c.pickup_location_id, pz.Borough AS pickup_borough, pz.Zone AS pickup_zone,
    c.dropoff_location_id, dz.Borough AS dropoff_borough, dz.Zone AS dropoff_zone,
    c.pickup_datetime, c.dropoff_datetime, c.store_and_fwd_flag, c.passenger_count,
    c.trip_distance, c.trip_type,
    CAST(date_diff('minute', date_trunc('minute', c.pickup_datetime),
                   date_trunc('minute', c.dropoff_datetime)) AS BIGINT) AS trip_duration_minutes,
    c.fare_amount, c.extra, c.mta_tax, c.tip_amount, c.tolls_amount, c.ehail_fee,
    c.improvement_surcharge, c.total_amount, c.payment_type, c.payment_type_description
  FROM clean_trips c
  LEFT JOIN zone_lookup pz ON c.pickup_location_id = pz.LocationID
  LEFT JOIN zone_lookup dz ON c.dropoff_location_id = dz.LocationID
),
monthly_revenue AS (
  SELECT
    CAST(date_trunc('month', pickup_datetime) AS DATE) AS revenue_month,
    pickup_location_id, pickup_zone, pickup_borough, taxi_type,
    count(trip_id) AS total_trips,
    CAST(sum(total_amount) AS DECIMAL(38,3)) AS total_revenue,
    CAST(sum(fare_amount) AS DECIMAL(38,3)) AS total_fare_amount,
    CAST(sum(extra) AS DECIMAL(38,3)) AS total_extra,
    CAST(sum(mta_tax) AS DECIMAL(38,3)) AS total_mta_tax,
    CAST(sum(tip_amount) AS DECIMAL(38,3)) AS total_tip_amount,
    CAST(sum(tolls_amount) AS DECIMAL(38,3)) AS total_tolls_amount,
    CAST(sum(improvement_surcharge) AS DECIMAL(38,3)) AS total_improvement_surcharge,
    CAST(sum(total_amount) AS DOUBLE) / count(total_amount) AS avg_revenue_per_trip,
    CAST(sum(fare_amount) AS DOUBLE) / count(fare_amount) AS avg_fare_amount,
    CAST(sum(tip_amount) AS DOUBLE) / count(tip_amount) AS avg_tip_amount,
    CAST(sum(trip_distance) AS DOUBLE) / count(trip_distance) AS avg_trip_distance,
    CAST(sum(trip_duration_minutes) AS DOUBLE) / count(trip_duration_minutes) AS avg_trip_duration_minutes,
    CAST(sum(passenger_count) AS DOUBLE) / count(passenger_count) AS avg_passenger_count,
    CAST(sum(trip_distance) AS DECIMAL(38,3)) AS total_distance,
    CAST(sum(passenger_count) AS BIGINT) AS total_passengers
  FROM fact_trips
  GROUP BY ALL
),
fingerprinted AS (
  SELECT md5(concat_ws('',
      CAST(vendor_id AS VARCHAR), strftime(pickup_datetime, '%Y-%m-%d %H:%M:%S'),
      strftime(dropoff_datetime, '%Y-%m-%d %H:%M:%S'), CAST(pickup_location_id AS VARCHAR),
      CAST(dropoff_location_id AS VARCHAR), CAST(passenger_count AS VARCHAR),
      CAST(trip_distance AS VARCHAR), CAST(fare_amount AS VARCHAR),
      CAST(tip_amount AS VARCHAR), CAST(total_amount AS VARCHAR),
      CAST(payment_type AS VARCHAR))) AS row_hash, *
  FROM union_trips
)
"""


def with_models(select: str) -> str:
    """A full statement: the model CTEs, then the query's own SELECT."""
    return "WITH " + MODEL_CTES.strip() + "\n" + select.strip()


TRIP_COLUMNS_SQL = (
    "taxi_type, vendor_id, rate_code_id, pickup_location_id, dropoff_location_id, "
    "pickup_datetime, dropoff_datetime, store_and_fwd_flag, passenger_count, trip_distance, "
    "trip_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, ehail_fee, "
    "improvement_surcharge, total_amount, payment_type"
)

STAGE_GREEN_SQL = with_models("SELECT * FROM stage_green")
STAGE_YELLOW_SQL = with_models("SELECT * FROM stage_yellow")
STAGE_FHV_SQL = with_models("SELECT * FROM stage_fhv")
UNION_TRIPS_SQL = with_models("SELECT * FROM union_trips")
UNION_TRIPS_POSITIONAL_SQL = with_models("SELECT * FROM union_trips_positional")

DIM_ZONES_SQL = """
SELECT CAST(LocationID AS INTEGER) AS location_id, Borough AS borough, Zone AS zone, service_zone
FROM zone_lookup
"""
DIM_PAYMENT_TYPE_SQL = """
SELECT CAST(payment_type AS INTEGER) AS payment_type_id, description AS payment_type_description
FROM payment_type_lookup
"""
DIM_VENDORS_SQL = with_models("""
SELECT vendor_id,
  CASE vendor_id WHEN 1 THEN 'Creative Mobile Technologies'
                 WHEN 2 THEN 'VeriFone Inc.'
                 WHEN 4 THEN 'Unknown/Other' END AS vendor_name
FROM (SELECT DISTINCT vendor_id FROM union_trips WHERE vendor_id IS NOT NULL)
ORDER BY vendor_id
""")

FARE_SIGN_PROFILE_SQL = with_models("SELECT * FROM fare_signs")
DROP_VOIDED_TRIPS_SQL = with_models("SELECT * FROM not_voided")
EARLIEST_DROPOFF_SQL = with_models("SELECT * FROM earliest")
KEEP_EARLIEST_DROPOFF_SQL = with_models("SELECT * FROM kept")
FLAG_VOIDED_TRIPS_SQL = with_models(f"""
SELECT {", ".join("u." + c.strip() for c in TRIP_COLUMNS_SQL.split(","))},
  CASE WHEN u.vendor_id IS NULL OR u.pickup_datetime IS NULL OR u.dropoff_datetime IS NULL
         OR u.pickup_location_id IS NULL OR u.dropoff_location_id IS NULL
         OR u.passenger_count IS NULL OR u.trip_distance IS NULL THEN NULL
       ELSE (g.has_positive = 1 AND g.has_negative = 1) END AS is_void
FROM union_trips u
LEFT JOIN (
  SELECT vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id,
    dropoff_location_id, passenger_count, trip_distance,
    max(CASE WHEN fare_amount > 0 THEN 1 ELSE 0 END) AS has_positive,
    max(CASE WHEN fare_amount < 0 THEN 1 ELSE 0 END) AS has_negative
  FROM union_trips
  GROUP BY ALL
) g
  ON u.vendor_id = g.vendor_id AND u.pickup_datetime = g.pickup_datetime
 AND u.dropoff_datetime = g.dropoff_datetime AND u.pickup_location_id = g.pickup_location_id
 AND u.dropoff_location_id = g.dropoff_location_id AND u.passenger_count = g.passenger_count
 AND u.trip_distance = g.trip_distance
""")

TRIP_SURROGATE_KEYS_SQL = with_models(f"""
SELECT md5(coalesce(CAST(vendor_id AS VARCHAR), '') || '|'
        || coalesce(strftime(pickup_datetime, '%Y-%m-%d %H:%M:%S'), '') || '|'
        || coalesce(CAST(pickup_location_id AS VARCHAR), '') || '|'
        || coalesce(taxi_type, '')) AS trip_id, {TRIP_COLUMNS_SQL}
FROM union_trips
""")
ROW_FINGERPRINTS_SQL = with_models("SELECT * FROM fingerprinted")
TRIP_DURATIONS_SQL = with_models(f"""
SELECT {TRIP_COLUMNS_SQL},
  CAST(date_diff('minute', date_trunc('minute', pickup_datetime),
                 date_trunc('minute', dropoff_datetime)) AS BIGINT) AS trip_duration_minutes
FROM union_trips
""")
PAYMENT_ENRICH_SQL = with_models("""
SELECT u.taxi_type, u.vendor_id, u.rate_code_id, u.pickup_location_id, u.dropoff_location_id,
  u.pickup_datetime, u.dropoff_datetime, u.store_and_fwd_flag, u.passenger_count,
  u.trip_distance, u.trip_type, u.fare_amount, u.extra, u.mta_tax, u.tip_amount,
  u.tolls_amount, u.ehail_fee, u.improvement_surcharge, u.total_amount,
  coalesce(u.payment_type, 0) AS payment_type,
  coalesce(p.description, 'Unknown') AS payment_type_description
FROM union_trips u
LEFT JOIN payment_type_lookup p ON coalesce(u.payment_type, 0) = p.payment_type
""")
ZONE_ENRICH_SQL = with_models(f"""
SELECT {", ".join("u." + c.strip() for c in TRIP_COLUMNS_SQL.split(","))},
  pz.Borough AS pickup_borough, pz.Zone AS pickup_zone,
  dz.Borough AS dropoff_borough, dz.Zone AS dropoff_zone
FROM union_trips u
LEFT JOIN zone_lookup pz ON u.pickup_location_id = pz.LocationID
LEFT JOIN zone_lookup dz ON u.dropoff_location_id = dz.LocationID
""")
CLEAN_TRIPS_SQL = with_models("SELECT * FROM clean_trips")
FACT_TRIPS_SQL = with_models("SELECT * FROM fact_trips")
MONTHLY_REVENUE_SQL = with_models("SELECT * FROM monthly_revenue")
MONTHLY_GRAIN_CHECK_SQL = with_models("""
SELECT revenue_month, pickup_location_id, pickup_zone, pickup_borough, taxi_type, count(*) AS n
FROM monthly_revenue
GROUP BY ALL
HAVING count(*) > 1
ORDER BY n DESC
""")

SERVICE_PERIOD_FILTER_SQL = with_models("""
SELECT * FROM fact_trips
WHERE lower(trim(taxi_type)) = 'green'
  AND pickup_datetime >= TIMESTAMP '2019-10-01 00:00:00'
  AND pickup_datetime < TIMESTAMP '2019-11-01 00:00:00'
""")
SERVICE_PERIOD_TRIP_COUNT_SQL = with_models("""
SELECT count(*) AS total_trips FROM fact_trips
WHERE lower(trim(taxi_type)) = 'green'
  AND pickup_datetime >= TIMESTAMP '2019-10-01 00:00:00'
  AND pickup_datetime < TIMESTAMP '2019-11-01 00:00:00'
""")
PAYMENT_TYPE_TRIP_COUNT_SQL = with_models(
    "SELECT count(*) AS count_of_trips FROM fact_trips WHERE payment_type = 1"
)
FACT_TRIP_COUNT_SQL = with_models('SELECT count(*) AS "count" FROM fact_trips')
FHV_TRIP_COUNT_SQL = with_models('SELECT count(*) AS "count" FROM stage_fhv')

TOP_ZONE_FROM_MONTHLY_SQL = with_models("""
SELECT pickup_zone, CAST(sum(total_revenue) AS DECIMAL(38,3)) AS revenue_2020
FROM monthly_revenue
WHERE taxi_type = 'green'
  AND revenue_month >= DATE '2020-01-01' AND revenue_month < DATE '2021-01-01'
GROUP BY pickup_zone
ORDER BY revenue_2020 DESC, pickup_zone ASC NULLS LAST
LIMIT 1
""")
TOP_ZONE_FROM_TRIPS_SQL = with_models("""
SELECT pickup_zone, CAST(sum(total_amount) AS DECIMAL(38,3)) AS revenue_2020
FROM fact_trips
WHERE lower(trim(taxi_type)) = 'green'
  AND pickup_datetime >= TIMESTAMP '2020-01-01 00:00:00'
  AND pickup_datetime < TIMESTAMP '2021-01-01 00:00:00'
  AND pickup_zone IS NOT NULL
GROUP BY pickup_zone
ORDER BY revenue_2020 DESC, pickup_zone ASC
LIMIT 1
""")

DUPLICATE_GROUPS_SQL = with_models("""
SELECT vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id,
  total_amount, count(*) AS cnt
FROM union_trips
GROUP BY ALL
HAVING count(*) > 1
""")
SURPLUS_DUPLICATE_COUNT_SQL = with_models("""
SELECT CAST(sum(cnt - 1) AS BIGINT) AS total_duplicate_rows
FROM (
  SELECT count(*) AS cnt FROM union_trips
  GROUP BY vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id,
    dropoff_location_id, total_amount
  HAVING count(*) > 1
)
""")
TRIP_LOOKUP_SQL = with_models("""
SELECT f.* FROM fact_trips f
WHERE f.trip_id = (
  SELECT trip_id FROM fact_trips GROUP BY trip_id
  ORDER BY count(*) DESC, trip_id ASC NULLS LAST LIMIT 1
)
ORDER BY total_amount DESC NULLS LAST, pickup_datetime ASC NULLS LAST
""")
FINGERPRINT_LOOKUP_SQL = with_models("""
SELECT * FROM fingerprinted
WHERE row_hash = (
  SELECT row_hash FROM fingerprinted GROUP BY row_hash
  ORDER BY count(*) DESC, row_hash ASC NULLS LAST LIMIT 1
)
ORDER BY pickup_datetime ASC NULLS LAST
""")

CHECK_NOT_NULL_SQL = with_models("""
SELECT 'trip_id' AS column_name, count(*) FILTER (WHERE trip_id IS NULL) AS failures FROM fact_trips
UNION ALL SELECT 'vendor_id', count(*) FILTER (WHERE vendor_id IS NULL) FROM fact_trips
UNION ALL SELECT 'taxi_type', count(*) FILTER (WHERE taxi_type IS NULL) FROM fact_trips
UNION ALL SELECT 'pickup_datetime', count(*) FILTER (WHERE pickup_datetime IS NULL) FROM fact_trips
UNION ALL SELECT 'total_amount', count(*) FILTER (WHERE total_amount IS NULL) FROM fact_trips
""")
CHECK_UNIQUE_SQL = with_models("""
SELECT trip_id, count(*) AS n FROM fact_trips
WHERE trip_id IS NOT NULL
GROUP BY trip_id HAVING count(*) > 1
""")
CHECK_ACCEPTED_VALUES_SQL = with_models("""
SELECT vendor_id, count(*) AS n FROM union_trips
WHERE vendor_id IS NOT NULL AND vendor_id NOT IN (1, 2, 4)
GROUP BY vendor_id
""")
CHECK_RELATIONSHIPS_SQL = with_models("""
SELECT 'pickup_location_id' AS column_name, pickup_location_id AS location_id, count(*) AS n
FROM fact_trips
WHERE pickup_location_id IS NOT NULL
  AND pickup_location_id NOT IN (SELECT LocationID FROM zone_lookup WHERE LocationID IS NOT NULL)
GROUP BY pickup_location_id
UNION ALL
SELECT 'dropoff_location_id', dropoff_location_id, count(*)
FROM fact_trips
WHERE dropoff_location_id IS NOT NULL
  AND dropoff_location_id NOT IN (SELECT LocationID FROM zone_lookup WHERE LocationID IS NOT NULL)
GROUP BY dropoff_location_id
""")
CHECK_SOURCE_FRESHNESS_SQL = """
WITH newest AS (
  SELECT 'green_tripdata' AS source, max(lpep_pickup_datetime) AS max_loaded_at FROM green_tripdata
  UNION ALL SELECT 'yellow_tripdata', max(tpep_pickup_datetime) FROM yellow_tripdata
  UNION ALL SELECT 'fhv_tripdata', max(pickup_datetime) FROM fhv_tripdata
), aged AS (
  SELECT source, max_loaded_at,
    CAST(date_diff('second', max_loaded_at, TIMESTAMP '2021-01-02 00:00:00') AS BIGINT) AS age_seconds
  FROM newest
)
SELECT source, max_loaded_at, age_seconds,
  CASE WHEN age_seconds > 172800 THEN 'error' WHEN age_seconds > 86400 THEN 'warn' ELSE 'pass' END AS status
FROM aged
"""

def _null_profile_sql() -> str:
    parts = []
    for service, columns in RAW_COLUMNS.items():
        table = RAW_TABLES[service]
        for name in [c for c, _ in columns] + ["source_file"]:
            parts.append(
                f"SELECT '{table}' AS table_name, '{name}' AS column_name, count(*) AS rows, "
                f'count(*) FILTER (WHERE "{name}" IS NULL) AS nulls FROM {table}'
            )
    return "\nUNION ALL\n".join(parts)


RAW_NULL_PROFILE_SQL = _null_profile_sql()

CLEANING_FUNNEL_SQL = with_models("""
SELECT r.taxi_type, r.raw_rows, s.staged_rows, v.after_void_rows, c.clean_rows, c.distinct_trips
FROM (
  SELECT 'green' AS taxi_type, count(*) AS raw_rows FROM green_tripdata
  UNION ALL SELECT 'yellow', count(*) FROM yellow_tripdata
) r
JOIN (SELECT taxi_type, count(*) AS staged_rows FROM union_trips GROUP BY taxi_type) s USING (taxi_type)
JOIN (SELECT taxi_type, count(*) AS after_void_rows FROM not_voided GROUP BY taxi_type) v USING (taxi_type)
JOIN (SELECT taxi_type, count(*) AS clean_rows, count(DISTINCT trip_id) AS distinct_trips
      FROM clean_trips GROUP BY taxi_type) c USING (taxi_type)
""")
PAYMENT_MIX_BY_MONTH_SQL = with_models("""
SELECT month, taxi_type, payment_type_description, trips, revenue,
  CAST(trips AS DOUBLE) / sum(trips) OVER (PARTITION BY month, taxi_type) AS trip_share
FROM (
  SELECT CAST(date_trunc('month', pickup_datetime) AS DATE) AS month, taxi_type,
    payment_type_description, count(*) AS trips,
    CAST(sum(total_amount) AS DECIMAL(38,3)) AS revenue
  FROM fact_trips GROUP BY ALL
)
""")
BOROUGH_MONTHLY_REVENUE_SQL = with_models("""
SELECT revenue_month, taxi_type, pickup_borough,
  CAST(sum(total_trips) AS BIGINT) AS total_trips,
  CAST(sum(total_revenue) AS DECIMAL(38,3)) AS total_revenue,
  CASE WHEN sum(total_trips) = 0 THEN NULL
       ELSE CAST(sum(total_revenue) AS DOUBLE) / sum(total_trips) END AS avg_revenue_per_trip
FROM monthly_revenue
GROUP BY ALL
""")
ZONE_PAIR_FLOWS_SQL = with_models("""
SELECT CAST(date_trunc('month', pickup_datetime) AS DATE) AS revenue_month, taxi_type,
  pickup_location_id, dropoff_location_id,
  any_value(pickup_zone) AS pickup_zone, any_value(dropoff_zone) AS dropoff_zone,
  count(*) AS trips, CAST(sum(total_amount) AS DECIMAL(38,3)) AS total_revenue,
  CAST(sum(trip_distance) AS DOUBLE) / count(trip_distance) AS avg_trip_distance
FROM fact_trips
GROUP BY 1, 2, 3, 4
""")
TOP_ZONES_PER_SERVICE_YEAR_SQL = with_models("""
SELECT taxi_type, year, rank, pickup_zone, revenue FROM (
  SELECT taxi_type, year, pickup_zone, revenue,
    CAST(row_number() OVER (PARTITION BY taxi_type, year ORDER BY revenue DESC, pickup_zone) AS INTEGER) AS rank
  FROM (
    SELECT taxi_type, CAST(year(revenue_month) AS INTEGER) AS year, pickup_zone,
      CAST(sum(total_revenue) AS DECIMAL(38,3)) AS revenue
    FROM monthly_revenue WHERE pickup_zone IS NOT NULL GROUP BY ALL
  )
) WHERE rank <= 5
""")
MONTHLY_SERVICE_SUMMARY_SQL = with_models("""
SELECT CAST(date_trunc('month', pickup_datetime) AS DATE) AS month, taxi_type, count(*) AS trips,
  CAST(sum(total_amount) AS DECIMAL(38,3)) AS revenue
FROM fact_trips GROUP BY 1, 2
UNION ALL
SELECT CAST(date_trunc('month', pickup_datetime) AS DATE), taxi_type, count(*), CAST(NULL AS DECIMAL(38,3))
FROM stage_fhv GROUP BY 1, 2
""")
VOID_RATE_BY_MONTH_SQL = with_models("""
SELECT month, taxi_type, rows, void_rows, CAST(void_rows AS DOUBLE) / rows AS void_share
FROM (
  SELECT CAST(date_trunc('month', u.pickup_datetime) AS DATE) AS month, u.taxi_type,
    count(*) AS rows,
    count(*) FILTER (WHERE s.has_positive = 1 AND s.has_negative = 1) AS void_rows
  FROM union_trips u
  JOIN fare_signs s
    ON u.vendor_id IS NOT DISTINCT FROM s.vendor_id
   AND u.pickup_datetime IS NOT DISTINCT FROM s.pickup_datetime
   AND u.pickup_location_id IS NOT DISTINCT FROM s.pickup_location_id
   AND u.taxi_type IS NOT DISTINCT FROM s.taxi_type
  GROUP BY 1, 2
)
""")
LATE_ARRIVAL_REPORT_SQL = """
WITH rows_by_file AS (
  SELECT 'green' AS service, source_file, lpep_pickup_datetime AS pickup FROM green_tripdata
  UNION ALL SELECT 'yellow', source_file, tpep_pickup_datetime FROM yellow_tripdata
  UNION ALL SELECT 'fhv', source_file, pickup_datetime FROM fhv_tripdata
), dated AS (
  SELECT service, source_file, pickup,
    CAST(date_trunc('month', pickup) AS DATE) AS pickup_month,
    make_date(CAST(regexp_extract(source_file, '(\\d{4})-(\\d{2})', 1) AS INTEGER),
              CAST(regexp_extract(source_file, '(\\d{4})-(\\d{2})', 2) AS INTEGER), 1) AS file_month
  FROM rows_by_file
)
SELECT service, source_file, count(*) AS rows,
  count(*) FILTER (WHERE pickup_month < file_month) AS late_rows,
  count(*) FILTER (WHERE pickup_month > file_month) AS early_rows,
  count(*) FILTER (WHERE pickup < TIMESTAMP '2019-01-01 00:00:00'
                      OR pickup >= TIMESTAMP '2021-01-01 00:00:00') AS out_of_span_rows
FROM dated
GROUP BY service, source_file
"""
EXACT_REPEAT_ROWS_SQL = """
SELECT 'green' AS service, (SELECT count(*) FROM green_tripdata) AS rows,
  (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (source_file) FROM green_tripdata)) AS distinct_rows,
  (SELECT count(*) FROM green_tripdata)
    - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (source_file) FROM green_tripdata)) AS surplus_rows
UNION ALL
SELECT 'yellow', (SELECT count(*) FROM yellow_tripdata),
  (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (source_file) FROM yellow_tripdata)),
  (SELECT count(*) FROM yellow_tripdata)
    - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (source_file) FROM yellow_tripdata))
UNION ALL
SELECT 'fhv', (SELECT count(*) FROM fhv_tripdata),
  (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (source_file) FROM fhv_tripdata)),
  (SELECT count(*) FROM fhv_tripdata)
    - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (source_file) FROM fhv_tripdata))
"""
FHV_MONTHLY_TRIPS_BY_BASE_SQL = with_models("""
SELECT CAST(date_trunc('month', pickup_datetime) AS DATE) AS month,
  upper(trim(dispatching_base_num)) AS base,
  count(*) AS trips,
  count(*) FILTER (WHERE sr_flag = '1') AS shared_trips,
  count(pickup_location_id) AS trips_with_pickup_zone
FROM stage_fhv
GROUP BY 1, 2
""")
FHV_ZONE_VOLUME_SQL = with_models("""
SELECT f.pickup_location_id, z.Borough AS borough, z.Zone AS zone, f.trips
FROM (
  SELECT pickup_location_id, count(*) AS trips FROM stage_fhv
  WHERE pickup_datetime >= TIMESTAMP '2019-01-01 00:00:00'
    AND pickup_datetime < TIMESTAMP '2020-01-01 00:00:00'
  GROUP BY pickup_location_id
) f
LEFT JOIN zone_lookup z ON f.pickup_location_id = z.LocationID
""")
UNION_MODE_REVENUE_DIFF_SQL = with_models("""
SELECT n.month, n.taxi_type, n.revenue_by_name, p.revenue_positional,
  CAST(n.revenue_by_name - p.revenue_positional AS DECIMAL(38,3)) AS difference
FROM (
  SELECT CAST(date_trunc('month', pickup_datetime) AS DATE) AS month, taxi_type,
    CAST(sum(total_amount) AS DECIMAL(38,3)) AS revenue_by_name
  FROM union_trips GROUP BY 1, 2
) n
JOIN (
  SELECT CAST(date_trunc('month', pickup_datetime) AS DATE) AS month, taxi_type,
    CAST(sum(total_amount) AS DECIMAL(38,3)) AS revenue_positional
  FROM union_trips_positional GROUP BY 1, 2
) p ON n.month IS NOT DISTINCT FROM p.month AND n.taxi_type = p.taxi_type
""")
LONE_REVERSALS_SQL = with_models("""
SELECT CAST(date_trunc('month', pickup_datetime) AS DATE) AS month, taxi_type, count(*) AS rows,
  CAST(sum(fare_amount) AS DECIMAL(38,3)) AS fare_amount,
  CAST(sum(total_amount) AS DECIMAL(38,3)) AS total_amount
FROM clean_trips
WHERE fare_amount < 0
GROUP BY 1, 2
""")
ZONE_HOURLY_PICKUPS_SQL = with_models("""
SELECT taxi_type, pickup_location_id, pickup_zone, CAST(hour(pickup_datetime) AS INTEGER) AS pickup_hour,
  count(*) AS trips, CAST(sum(total_amount) AS DECIMAL(38,3)) AS total_revenue
FROM fact_trips
GROUP BY 1, 2, 3, 4
""")
AIRPORT_TRIP_REVENUE_SQL = with_models("""
SELECT CAST(date_trunc('month', pickup_datetime) AS DATE) AS month, taxi_type, count(*) AS trips,
  CAST(sum(total_amount) AS DECIMAL(38,3)) AS revenue
FROM fact_trips
WHERE pickup_location_id IN (SELECT LocationID FROM zone_lookup WHERE service_zone = 'Airports')
   OR dropoff_location_id IN (SELECT LocationID FROM zone_lookup WHERE service_zone = 'Airports')
GROUP BY 1, 2
""")
VENDOR_MONTHLY_SHARE_SQL = with_models("""
SELECT CAST(date_trunc('month', pickup_datetime) AS DATE) AS month, taxi_type,
  CASE vendor_id WHEN 1 THEN 'Creative Mobile Technologies' WHEN 2 THEN 'VeriFone Inc.' WHEN 4 THEN 'Unknown/Other' END
    AS vendor_name,
  count(*) AS trips,
  count(*) / sum(count(*)) OVER (PARTITION BY CAST(date_trunc('month', pickup_datetime) AS DATE), taxi_type) AS trip_share
FROM fact_trips
GROUP BY 1, 2, 3
""")
REVENUE_YEAR_OVER_YEAR_SQL = with_models("""
SELECT *, revenue_2020 - revenue_2019 AS revenue_change,
  CAST(revenue_2020 - revenue_2019 AS DOUBLE) / nullif(CAST(revenue_2019 AS DOUBLE), 0) AS change_ratio
FROM (
  SELECT taxi_type, pickup_location_id, CAST(month(revenue_month) AS INTEGER) AS month, any_value(pickup_zone) AS pickup_zone,
    CAST(coalesce(sum(total_trips) FILTER (WHERE year(revenue_month) = 2019), 0) AS BIGINT) AS trips_2019,
    CAST(coalesce(sum(total_trips) FILTER (WHERE year(revenue_month) = 2020), 0) AS BIGINT) AS trips_2020,
    CAST(coalesce(sum(total_revenue) FILTER (WHERE year(revenue_month) = 2019), 0) AS DECIMAL(38,3)) AS revenue_2019,
    CAST(coalesce(sum(total_revenue) FILTER (WHERE year(revenue_month) = 2020), 0) AS DECIMAL(38,3)) AS revenue_2020
  FROM monthly_revenue
  WHERE year(revenue_month) IN (2019, 2020)
  GROUP BY 1, 2, 3
)
""")
VOIDED_TRIP_BALANCE_SQL = with_models("""
SELECT vendor_id, pickup_datetime, pickup_location_id, taxi_type, count(*) AS trip_rows,
  count(*) FILTER (WHERE fare_amount > 0) AS charge_rows, count(*) FILTER (WHERE fare_amount < 0) AS reversal_rows,
  CAST(sum(fare_amount) AS DECIMAL(38,3)) AS net_fare, CAST(sum(total_amount) AS DECIMAL(38,3)) AS net_total
FROM union_trips
GROUP BY 1, 2, 3, 4
HAVING count(*) FILTER (WHERE fare_amount > 0) > 0 AND count(*) FILTER (WHERE fare_amount < 0) > 0
""")
