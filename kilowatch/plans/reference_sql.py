"""Reference SQL, in DuckDB's dialect, of the queries whose results are exact.

Each constant states what one query returns, written independently of the
Spark code, over the input tables registered as views under their own names.
The test suite runs them in DuckDB and compares the results with the Spark
queries. ``READINGS_CTE`` decodes ``meter_messages`` with the same rules as
``kilowatch.operators.parse`` and is the first part of most statements.
"""

READINGS_CTE = r"""
WITH records AS (
    SELECT partition_id, offset_no, arrival_ts, meter_key, payload, topic
    FROM (SELECT *, row_number() OVER (PARTITION BY partition_id, offset_no) AS copy_no FROM meter_messages)
    WHERE copy_no = 1
),
split_records AS (
    SELECT partition_id, offset_no, arrival_ts, payload,
           coalesce(len(string_split(payload, '|')), 0) AS n_fields,
           [regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$|[\t\n]', '', 'g')
            for x in string_split(payload, '|')[1:8]] AS f
    FROM records
),
fields AS (
    SELECT partition_id, offset_no, arrival_ts, payload, n_fields,
           f[1] AS f1, f[2] AS f2, f[3] AS f3, f[4] AS f4, f[5] AS f5, f[6] AS f6, f[7] AS f7, f[8] AS f8,
           regexp_extract(f[1], '^(\d{4})-(\d{1,2})-(\d{1,2}) (\d{1,2}):(\d{1,2}):(\d{1,2})(\.(\d+))?$',
                          ['y', 'mo', 'd', 'h', 'mi', 's', 'dot', 'frac']) AS t
    FROM split_records
),
parts AS (
    SELECT *,
           TRY_CAST(t.y AS INT) AS y, TRY_CAST(t.mo AS INT) AS mo, TRY_CAST(t.d AS INT) AS d,
           TRY_CAST(t.h AS BIGINT) AS h, TRY_CAST(t.mi AS BIGINT) AS mi, TRY_CAST(t.s AS BIGINT) AS s,
           coalesce(TRY_CAST(rpad(left(t.frac, 6), 6, '0') AS BIGINT), 0) AS us
    FROM fields
),
typed AS (
    SELECT *,
           CASE WHEN y IS NOT NULL AND mo BETWEEN 1 AND 12 AND d >= 1 AND h < 24 AND mi < 60 AND s < 60
                     AND month(make_date(y, greatest(least(mo, 12), 1), 1) + (least(d, 40) - 1)) = mo
                THEN make_timestamp(epoch_us(make_date(y, greatest(least(mo, 12), 1), 1)::TIMESTAMP)
                                    + (d - 1) * 86400000000 + (h * 3600 + mi * 60 + s) * 1000000 + us)
           END AS ts,
           CASE WHEN regexp_full_match(f3, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[dDfF]?')
                THEN TRY_CAST(regexp_replace(f3, '[dDfF]$', '') AS DOUBLE) END AS n3,
           CASE WHEN regexp_full_match(f6, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[dDfF]?')
                THEN TRY_CAST(regexp_replace(f6, '[dDfF]$', '') AS DOUBLE) END AS n6,
           CASE WHEN regexp_full_match(f7, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[dDfF]?')
                THEN TRY_CAST(regexp_replace(f7, '[dDfF]$', '') AS DOUBLE) END AS n7,
           CASE WHEN regexp_full_match(f8, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[dDfF]?')
                THEN TRY_CAST(regexp_replace(f8, '[dDfF]$', '') AS DOUBLE) END AS n8
    FROM parts
),
judged AS (
    SELECT *,
           CASE WHEN payload IS NULL OR n_fields < 8 THEN 'too_few_fields'
                WHEN ts IS NULL THEN 'bad_timestamp'
                WHEN n3 IS NULL OR NOT isfinite(n3) OR n6 IS NULL OR NOT isfinite(n6)
                  OR n7 IS NULL OR NOT isfinite(n7) OR n8 IS NULL OR NOT isfinite(n8) THEN 'bad_number'
           END AS reason
    FROM typed
),
readings AS (
    SELECT ts, f2 AS meter_id, n3 AS usage_kwh, f4 AS substation_id, f5 AS city,
           n6 AS max_voltage, n7 AS min_voltage, n8 AS powercut_duration,
           split_part(f2, '$', 1) AS meter_type,
           partition_id, offset_no, arrival_ts::TIMESTAMP AS arrival_ts
    FROM judged WHERE reason IS NULL
)
"""

PARSED_READINGS_SQL = READINGS_CTE + "SELECT * FROM readings"

MALFORMED_READINGS_SQL = (
    READINGS_CTE
    + "SELECT partition_id, offset_no, arrival_ts::TIMESTAMP AS arrival_ts, payload, reason FROM judged WHERE reason IS NOT NULL"
)

WINDOW_NATIONAL_CONSUMPTION_SQL = (
    READINGS_CTE
    + r"""
SELECT w AS window_end,
       CASE WHEN grouping(city) = 1 THEN 'uk' ELSE city END AS area,
       grouping(city) = 1 AS is_national,
       CAST(round_even(sum(CAST(usage_kwh AS DECIMAL(28,10))), 4) AS DOUBLE) AS usage_kwh
FROM (SELECT make_timestamp((epoch_us(ts) // 15000000 + 1) * 15000000) AS w, * FROM readings)
GROUP BY GROUPING SETS ((w, city), (w))
"""
)

# Shorthands used below: window end of a reading, exact sum, hour start.
_W15 = "make_timestamp((epoch_us(ts) // 15000000 + 1) * 15000000)"
_HOUR = "date_trunc('hour', ts)"


def _xsum(col: str) -> str:
    return f"CAST(sum(CAST({col} AS DECIMAL(28,10))) AS DOUBLE)"


def _r4sum(col: str) -> str:
    return f"CAST(round_even(sum(CAST({col} AS DECIMAL(28,10))), 4) AS DOUBLE)"


CLEAN_FIELDS_SQL = READINGS_CTE + """
SELECT partition_id, offset_no, f1, f2, f3, f4, f5, f6, f7, f8
FROM fields WHERE payload IS NOT NULL AND n_fields >= 8
"""

METER_TYPE_SQL = READINGS_CTE + """
SELECT meter_type, count(*) AS readings, count(DISTINCT meter_id) AS meters FROM readings GROUP BY meter_type
"""

TIME_BUCKET_KEYS_SQL = READINGS_CTE + """
SELECT partition_id, offset_no, ts,
       't_' || ((epoch_us(ts) // 1000) // 1000) AS second_key,
       't_' || ((epoch_us(ts) // 1000) // 15000) AS s15_key,
       't_' || ((epoch_us(ts) // 1000) // 30000) AS s30_key,
       't_' || ((epoch_us(ts) // 1000) // 60000) AS minute_key,
       't_' || ((epoch_us(ts) // 1000) // 3600000) AS hour_key
FROM readings
"""

METER_HOUR_KEYS_SQL = READINGS_CTE + f"""
SELECT partition_id, offset_no, meter_id, ts,
       strftime({_HOUR} + INTERVAL 1 HOUR, '%Y-%m-%d %H:%M') AS hour_ending,
       meter_id || ':' || (epoch_us(ts) // 3600000000) AS meter_hour_key
FROM readings
"""

INGEST_QUALITY_REPORT_SQL = READINGS_CTE + """
SELECT date_trunc('hour', arrival_ts::TIMESTAMP) AS arrival_hour, coalesce(reason, 'accepted') AS outcome,
       count(*) AS messages
FROM judged GROUP BY ALL
"""

WINDOW_CITY_CONSUMPTION_SQL = READINGS_CTE + f"""
SELECT {_W15} AS window_end, city, {_r4sum('usage_kwh')} AS usage_kwh FROM readings GROUP BY ALL
"""

WINDOW_CITY_VOLTAGE_SQL = READINGS_CTE + f"""
SELECT {_W15} AS window_end, city,
       CAST(round_even(min(CAST(min_voltage AS DECIMAL(28,10))), 4) AS DOUBLE) AS min_voltage,
       CAST(round_even(max(CAST(max_voltage AS DECIMAL(28,10))), 4) AS DOUBLE) AS max_voltage
FROM readings GROUP BY ALL
"""

WINDOW_NATIONAL_VOLTAGE_SQL = READINGS_CTE + f"""
SELECT w AS window_end,
       CASE WHEN grouping(city) = 1 THEN 'uk' ELSE city END AS area,
       grouping(city) = 1 AS is_national,
       CAST(round_even(min(CAST(min_voltage AS DECIMAL(28,10))), 4) AS DOUBLE) AS min_voltage,
       CAST(round_even(max(CAST(max_voltage AS DECIMAL(28,10))), 4) AS DOUBLE) AS max_voltage
FROM (SELECT {_W15} AS w, * FROM readings)
GROUP BY GROUPING SETS ((w, city), (w))
"""

WINDOW_TOTAL_USAGE_SQL = READINGS_CTE + f"""
SELECT make_timestamp((epoch_us(ts) // 1000000 + 1) * 1000000) AS window_end,
       {_xsum('usage_kwh')} AS usage_kwh, count(*) AS readings
FROM readings GROUP BY ALL
"""

ARRIVAL_WINDOW_CONSUMPTION_SQL = READINGS_CTE + f"""
SELECT w AS window_end,
       CASE WHEN grouping(city) = 1 THEN 'uk' ELSE city END AS area,
       grouping(city) = 1 AS is_national,
       {_r4sum('usage_kwh')} AS usage_kwh
FROM (SELECT make_timestamp((epoch_us(arrival_ts) // 15000000 + 1) * 15000000) AS w, * FROM readings)
GROUP BY GROUPING SETS ((w, city), (w))
"""

WINDOW_READING_COUNT_SQL = READINGS_CTE + f"""
SELECT {_W15} AS window_end, city, count(*) AS readings, count(DISTINCT meter_id) AS meters
FROM readings GROUP BY ALL
"""

SLIDING_WINDOW_CONSUMPTION_SQL = READINGS_CTE + f"""
SELECT make_timestamp((epoch_us(ts) // 15000000 + k) * 15000000) AS window_end, city,
       {_r4sum('usage_kwh')} AS usage_kwh, count(*) AS readings
FROM readings, (SELECT unnest([1, 2, 3, 4]) AS k)
GROUP BY ALL
"""

LATE_READINGS_SQL = READINGS_CTE + f"""
SELECT partition_id, offset_no, meter_id, city, ts, arrival_ts, {_W15} AS window_end,
       (epoch_us(arrival_ts) - epoch_us(ts)) / 1e6 AS delay_seconds
FROM readings WHERE arrival_ts > {_W15} + INTERVAL 30 SECOND
"""

CITY_SHARE_OF_NATIONAL_SQL = READINGS_CTE + f"""
, c AS (SELECT {_W15} AS window_end, city, {_r4sum('usage_kwh')} AS usage_kwh FROM readings GROUP BY ALL),
n AS (SELECT {_W15} AS window_end, {_r4sum('usage_kwh')} AS uk_kwh FROM readings GROUP BY ALL)
SELECT window_end, city, usage_kwh, uk_kwh, CASE WHEN uk_kwh <> 0 THEN usage_kwh / uk_kwh END AS share
FROM c JOIN n USING (window_end)
"""

PEAK_WINDOW_PER_CITY_SQL = READINGS_CTE + f"""
, c AS (SELECT {_W15} AS window_end, city, {_r4sum('usage_kwh')} AS usage_kwh FROM readings GROUP BY ALL),
d AS (SELECT *, CAST(window_end - INTERVAL 15 SECOND AS DATE) AS day FROM c)
SELECT city, day, window_end AS peak_window_end, usage_kwh AS peak_kwh, windows
FROM (SELECT *, row_number() OVER (PARTITION BY city, day ORDER BY usage_kwh DESC, window_end) AS rn,
             count(*) OVER (PARTITION BY city, day) AS windows FROM d)
WHERE rn = 1
"""

CUMULATIVE_WINDOW_USAGE_SQL = READINGS_CTE + f"""
, c AS (SELECT {_W15} AS window_end, city, round_even(sum(CAST(usage_kwh AS DECIMAL(28,10))), 4) AS k FROM readings GROUP BY ALL)
SELECT window_end, city, CAST(k AS DOUBLE) AS window_kwh,
       CAST(sum(k) OVER (PARTITION BY city ORDER BY window_end) AS DOUBLE) AS cumulative_kwh
FROM c
"""

TOTAL_USAGE_SQL = READINGS_CTE + """
SELECT coalesce(CAST(sum(CAST(usage_kwh AS DECIMAL(28,10))) AS DOUBLE), 0.0) AS total_usage_kwh, count(*) AS readings
FROM readings
"""

CITY_USAGE_SQL = READINGS_CTE + f"SELECT city, {_xsum('usage_kwh')} AS usage_kwh FROM readings GROUP BY ALL"

METER_HOUR_USAGE_SQL = READINGS_CTE + f"""
SELECT meter_id, {_HOUR} AS hour_start,
       meter_id || ':' || (epoch_us({_HOUR}) // 3600000000) AS meter_hour_key,
       strftime({_HOUR} + INTERVAL 1 HOUR, '%Y-%m-%d %H:%M') AS hour_ending,
       {_xsum('usage_kwh')} AS usage_kwh, count(*) AS readings
FROM readings GROUP BY meter_id, {_HOUR}
"""

MINUTE_USAGE_SQL = READINGS_CTE + f"""
SELECT date_trunc('minute', ts) AS minute_start,
       't_' || (epoch_us(date_trunc('minute', ts)) // 60000000) AS minute_key,
       {_xsum('usage_kwh')} AS usage_kwh, count(*) AS readings
FROM readings GROUP BY date_trunc('minute', ts)
"""

RUNNING_MAX_VOLTAGE_SQL = READINGS_CTE + "SELECT max(max_voltage) AS max_voltage FROM readings"

RUNNING_MIN_VOLTAGE_SQL = READINGS_CTE + "SELECT min(min_voltage) AS min_voltage FROM readings"

BATCH_METER_HOUR_USAGE_SQL = READINGS_CTE + f"""
SELECT date_trunc('minute', arrival_ts) AS batch_start, meter_id,
       strftime({_HOUR} + INTERVAL 1 HOUR, '%Y-%m-%d %H:%M') AS hour_ending,
       {_xsum('usage_kwh')} AS usage_kwh, count(*) AS readings
FROM readings GROUP BY ALL
"""

BATCH_VOLTAGE_EXTREMES_SQL = READINGS_CTE + """
SELECT date_trunc('minute', arrival_ts) AS batch_start, max(max_voltage) AS max_voltage, min(min_voltage) AS min_voltage
FROM readings GROUP BY ALL
"""

READING_COUNT_SQL = READINGS_CTE + """
SELECT date_trunc('minute', arrival_ts) AS batch_start, count(*) AS readings FROM readings GROUP BY ALL
"""

USAGE_CHANGELOG_SQL = READINGS_CTE + """
, b AS (SELECT date_trunc('minute', arrival_ts) AS batch_start, city, sum(CAST(usage_kwh AS DECIMAL(28,10))) AS k
        FROM readings GROUP BY ALL)
SELECT batch_start, city, CAST(sum(k) OVER (PARTITION BY city ORDER BY batch_start) AS DOUBLE) AS total_kwh FROM b
"""

LOOKUP_TOTAL_USAGE_SQL = READINGS_CTE + """
SELECT request_id, args,
       (SELECT coalesce(CAST(sum(CAST(usage_kwh AS DECIMAL(28,10))) AS DOUBLE), 0.0) FROM readings) AS total_usage_kwh
FROM lookup_requests WHERE function_name = 'total-usage'
"""

LOOKUP_CITY_USAGE_SQL = READINGS_CTE + f"""
, c AS (SELECT city, {_xsum('usage_kwh')} AS u FROM readings GROUP BY ALL)
SELECT request_id, args, u AS city_usage_kwh
FROM lookup_requests LEFT JOIN c ON args = c.city WHERE function_name = 'city-usage'
"""

LOOKUP_METER_HOUR_USAGE_SQL = READINGS_CTE + f"""
, c AS (SELECT meter_id || ':' || (epoch_us(ts) // 3600000000) AS k, {_xsum('usage_kwh')} AS u FROM readings GROUP BY ALL)
SELECT request_id, args, u AS hour_usage_kwh
FROM lookup_requests LEFT JOIN c ON args = c.k WHERE function_name = 'customer-hourly-usage'
"""

LOOKUP_MINUTE_USAGE_SQL = READINGS_CTE + f"""
, c AS (SELECT 't_' || (epoch_us(ts) // 60000000) AS k, {_xsum('usage_kwh')} AS u FROM readings GROUP BY ALL)
SELECT request_id, args, u AS minute_usage_kwh
FROM lookup_requests LEFT JOIN c ON args = c.k WHERE function_name = 'minute-total-usage'
"""

_ANSWER_ALL = """
, tot AS (SELECT 'total-usage' AS fn, '' AS k, coalesce(CAST(sum(CAST(usage_kwh AS DECIMAL(28,10))) AS DOUBLE), 0.0) AS u FROM readings),
cit AS (SELECT 'city-usage' AS fn, city AS k, CAST(sum(CAST(usage_kwh AS DECIMAL(28,10))) AS DOUBLE) AS u FROM readings GROUP BY ALL),
mh AS (SELECT 'customer-hourly-usage' AS fn, meter_id || ':' || (epoch_us(ts) // 3600000000) AS k,
              CAST(sum(CAST(usage_kwh AS DECIMAL(28,10))) AS DOUBLE) AS u FROM readings GROUP BY ALL),
mi AS (SELECT 'minute-total-usage' AS fn, 't_' || (epoch_us(ts) // 60000000) AS k,
              CAST(sum(CAST(usage_kwh AS DECIMAL(28,10))) AS DOUBLE) AS u FROM readings GROUP BY ALL),
ans AS (SELECT * FROM tot UNION ALL SELECT * FROM cit UNION ALL SELECT * FROM mh UNION ALL SELECT * FROM mi)
SELECT request_id, function_name, args, u AS answer_kwh
FROM lookup_requests q LEFT JOIN ans
  ON q.function_name = ans.fn AND (CASE WHEN q.function_name = 'total-usage' THEN '' ELSE q.args END) = ans.k
"""

ANSWER_REQUESTS_STREAM_SQL = READINGS_CTE + _ANSWER_ALL

_AS_OF = """
, q AS (SELECT request_id, function_name, args, requested_at::TIMESTAMP AS requested_at FROM lookup_requests),
keyed AS (SELECT arrival_ts, usage_kwh, city, meter_id || ':' || (epoch_us(ts) // 3600000000) AS mh,
                 't_' || (epoch_us(ts) // 60000000) AS mi FROM readings)
SELECT request_id, function_name, args, requested_at,
       CASE function_name
         WHEN 'total-usage' THEN coalesce((SELECT CAST(sum(CAST(usage_kwh AS DECIMAL(28,10))) AS DOUBLE) FROM keyed
                                           WHERE arrival_ts <= q.requested_at), 0.0)
         WHEN 'city-usage' THEN (SELECT CAST(sum(CAST(usage_kwh AS DECIMAL(28,10))) AS DOUBLE) FROM keyed
                                 WHERE arrival_ts <= q.requested_at AND city = q.args)
         WHEN 'customer-hourly-usage' THEN (SELECT CAST(sum(CAST(usage_kwh AS DECIMAL(28,10))) AS DOUBLE) FROM keyed
                                            WHERE arrival_ts <= q.requested_at AND mh = q.args)
         WHEN 'minute-total-usage' THEN (SELECT CAST(sum(CAST(usage_kwh AS DECIMAL(28,10))) AS DOUBLE) FROM keyed
                                         WHERE arrival_ts <= q.requested_at AND mi = q.args)
       END AS answer_kwh
FROM q
"""

USAGE_STATISTICS_JOB_SQL = READINGS_CTE + _AS_OF.replace("SELECT request_id, function_name, args, requested_at,\n       CASE", "SELECT request_id, function_name, args,\n       CASE")

RUNNING_TOTAL_JOB_SQL = (
    "SELECT request_id, requested_at, answer_kwh AS total_usage_kwh FROM ("
    + READINGS_CTE + _AS_OF + ") WHERE function_name = 'total-usage'"
)

CITY_USAGE_JOB_SQL = (
    "SELECT request_id, args, requested_at, answer_kwh AS city_usage_kwh FROM ("
    + READINGS_CTE + _AS_OF + ") WHERE function_name = 'city-usage'"
)

DAILY_METER_USAGE_SQL = READINGS_CTE + f"""
SELECT meter_id, CAST(ts AS DATE) AS reading_date, {_xsum('usage_kwh')} AS usage_kwh, count(*) AS readings,
       min(ts) AS first_ts, max(ts) AS last_ts, {_xsum('powercut_duration')} AS powercut_seconds
FROM readings GROUP BY ALL
"""

METER_TYPE_HOURLY_USAGE_SQL = READINGS_CTE + f"""
SELECT {_HOUR} AS hour_start, city, meter_type, {_xsum('usage_kwh')} AS usage_kwh, count(*) AS readings,
       count(DISTINCT meter_id) AS meters
FROM readings GROUP BY ALL
"""

SUBSTATION_WINDOW_LOAD_SQL = READINGS_CTE + """
, w AS (SELECT substation_id, make_timestamp((epoch_us(ts) // 900000000 + 1) * 900000000) AS window_end,
               sum(CAST(usage_kwh AS DECIMAL(28,10))) AS k, count(*) AS readings FROM readings GROUP BY ALL)
SELECT w.substation_id, window_end, CAST(k AS DOUBLE) AS usage_kwh, readings, CAST(k * 4 AS DOUBLE) AS avg_load_kw,
       s.capacity_kva, CAST(k * 4 AS DOUBLE) / s.capacity_kva AS utilization
FROM w LEFT JOIN substations s ON w.substation_id = s.substation_id
"""

TOP_METERS_BY_CITY_SQL = READINGS_CTE + """
, m AS (SELECT city, meter_id, sum(CAST(usage_kwh AS DECIMAL(28,10))) AS k, count(*) AS readings FROM readings GROUP BY ALL)
SELECT city, CAST(rn AS INTEGER) AS rank, meter_id, CAST(k AS DOUBLE) AS usage_kwh, readings
FROM (SELECT *, row_number() OVER (PARTITION BY city ORDER BY k DESC, meter_id) AS rn FROM m) WHERE rn <= 10
"""

HOUR_OVER_HOUR_CHANGE_SQL = READINGS_CTE + f"""
, h AS (SELECT city, {_HOUR} AS hour_start, {_xsum('usage_kwh')} AS usage_kwh FROM readings GROUP BY ALL)
SELECT a.city, a.hour_start, a.usage_kwh, b.usage_kwh AS prev_kwh,
       CASE WHEN b.usage_kwh <> 0 THEN (a.usage_kwh - b.usage_kwh) / b.usage_kwh END AS change
FROM h a LEFT JOIN h b ON a.city = b.city AND b.hour_start = a.hour_start - INTERVAL 1 HOUR
"""

VOLTAGE_EXCURSIONS_SQL = READINGS_CTE + """
SELECT partition_id, offset_no, meter_id, substation_id, city, ts, min_voltage, max_voltage,
       CASE WHEN min_voltage < 216.2 AND max_voltage > 253.0 THEN 'both' WHEN min_voltage < 216.2 THEN 'low' ELSE 'high' END AS kind,
       powercut_duration > 0 AS powercut
FROM readings WHERE min_voltage < 216.2 OR max_voltage > 253.0
"""

POWERCUT_SUMMARY_SQL = READINGS_CTE + """
, c AS (SELECT substation_id, CAST(ts AS DATE) AS day, count(*) AS cut_readings, count(DISTINCT meter_id) AS meters_affected,
               CAST(sum(CAST(powercut_duration AS DECIMAL(28,10))) AS DOUBLE) AS total_cut, min(min_voltage) AS lowest_voltage
        FROM readings WHERE powercut_duration > 0 GROUP BY ALL)
SELECT c.substation_id, day, s.city, cut_readings, meters_affected, total_cut, lowest_voltage
FROM c LEFT JOIN substations s ON c.substation_id = s.substation_id
"""

NATIONAL_DAILY_SUMMARY_SQL = READINGS_CTE + f"""
SELECT CAST(ts AS DATE) AS day, {_xsum('usage_kwh')} AS usage_kwh, count(*) AS readings,
       count(DISTINCT meter_id) AS meters, count(DISTINCT city) AS cities, max(max_voltage) AS max_voltage,
       min(min_voltage) AS min_voltage, count(*) FILTER (WHERE powercut_duration > 0) AS cut_readings,
       count(*) FILTER (WHERE arrival_ts > {_W15} + INTERVAL 45 SECOND) AS late_readings
FROM readings GROUP BY ALL
"""

CITY_SPELLING_VARIANTS_SQL = READINGS_CTE + """
, s AS (SELECT city, count(*) AS readings FROM readings GROUP BY ALL)
SELECT s.city, s.readings, a.area, coalesce(s.city = a.display_name, false) AS canonical
FROM s LEFT JOIN (SELECT * FROM report_areas WHERE NOT is_national) a ON lower(s.city) = a.area
"""

CLOCK_SKEW_METERS_SQL = READINGS_CTE + """
SELECT meter_id, count(*) AS readings,
       count(*) FILTER (WHERE (epoch_us(ts) - epoch_us(arrival_ts)) / 1e6 > 5) AS ahead_readings,
       max((epoch_us(ts) - epoch_us(arrival_ts)) / 1e6) AS max_ahead_seconds
FROM readings GROUP BY ALL HAVING count(*) FILTER (WHERE (epoch_us(ts) - epoch_us(arrival_ts)) / 1e6 > 5) > 0
"""

PRODUCER_RETRY_DUPLICATES_SQL = READINGS_CTE + """
SELECT meter_id, ts, count(*) AS copies, count(DISTINCT usage_kwh) AS distinct_usages,
       min(arrival_ts) AS first_arrival, max(arrival_ts) AS last_arrival
FROM readings GROUP BY ALL HAVING count(*) > 1
"""

METER_SESSIONS_SQL = READINGS_CTE + """
, o AS (SELECT meter_id, ts, usage_kwh, lag(ts) OVER (PARTITION BY meter_id ORDER BY ts) AS prev FROM readings),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR epoch_us(ts) - epoch_us(prev) >= 300000000 THEN 1 ELSE 0 END)
                 OVER (PARTITION BY meter_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sid FROM o)
SELECT meter_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS readings,
       CAST(sum(CAST(usage_kwh AS DECIMAL(28,10))) AS DOUBLE) AS usage_kwh
FROM s GROUP BY meter_id, sid
"""

METER_REPORTING_GAPS_SQL = READINGS_CTE + """
, t AS (SELECT DISTINCT meter_id, ts FROM readings),
o AS (SELECT meter_id, lag(ts) OVER (PARTITION BY meter_id ORDER BY ts) AS gap_start, ts AS gap_end FROM t)
SELECT meter_id, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds
FROM o WHERE gap_start IS NOT NULL AND epoch_us(gap_end) - epoch_us(gap_start) > 60000000
"""

_VERSIONS = """
, versions AS (SELECT DISTINCT meter_id, updated_at::TIMESTAMP AS updated_at, meter_type, substation_id, city, status,
                      installed_on, firmware FROM meter_registry)
"""

CURRENT_METER_REGISTRY_SQL = "WITH " + _VERSIONS.strip()[2:] + """
SELECT meter_id, updated_at, meter_type, substation_id, city, status, installed_on, firmware, versions
FROM (SELECT *, row_number() OVER (PARTITION BY meter_id ORDER BY updated_at DESC) AS rn,
             count(*) OVER (PARTITION BY meter_id) AS versions FROM versions)
WHERE rn = 1
"""

REGISTRY_VALIDITY_INTERVALS_SQL = "WITH " + _VERSIONS.strip()[2:] + """
SELECT meter_id, updated_at AS valid_from, lead(updated_at) OVER (PARTITION BY meter_id ORDER BY updated_at) AS valid_to,
       lead(updated_at) OVER (PARTITION BY meter_id ORDER BY updated_at) IS NULL AS is_current,
       meter_type, substation_id, city, status, installed_on, firmware
FROM versions
"""

REGISTRY_CITY_MISMATCH_SQL = READINGS_CTE + _VERSIONS + r"""
, j AS (SELECT r.meter_id, r.city AS reading_city, v.city AS registry_city
        FROM readings r ASOF JOIN versions v ON r.meter_id = v.meter_id AND r.ts >= v.updated_at)
SELECT meter_id, reading_city, registry_city, count(*) AS readings
FROM j
WHERE NOT coalesce(lower(regexp_replace(reading_city, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'))
                   = lower(regexp_replace(registry_city, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')), false)
GROUP BY ALL
"""

UNREGISTERED_METER_READINGS_SQL = READINGS_CTE + f"""
SELECT meter_id, count(*) AS readings, {_xsum('usage_kwh')} AS usage_kwh, min(ts) AS first_ts, max(ts) AS last_ts
FROM readings WHERE meter_id NOT IN (SELECT meter_id FROM meter_registry WHERE meter_id IS NOT NULL)
GROUP BY ALL
"""

SILENT_METERS_SQL = READINGS_CTE + _VERSIONS + """
, cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY meter_id ORDER BY updated_at DESC) AS rn FROM versions)
          WHERE rn = 1)
SELECT meter_id, substation_id, city, updated_at FROM cur
WHERE status = 'active' AND meter_id NOT IN (SELECT meter_id FROM readings)
"""

READINGS_UPSERT_SQL = READINGS_CTE + """
SELECT meter_id, ts,
       arg_max(usage_kwh, (arrival_ts, partition_id, offset_no)) AS usage_kwh,
       arg_max(substation_id, (arrival_ts, partition_id, offset_no)) AS substation_id,
       arg_max(city, (arrival_ts, partition_id, offset_no)) AS city,
       arg_max(max_voltage, (arrival_ts, partition_id, offset_no)) AS max_voltage,
       arg_max(min_voltage, (arrival_ts, partition_id, offset_no)) AS min_voltage,
       arg_max(powercut_duration, (arrival_ts, partition_id, offset_no)) AS powercut_duration,
       arg_max(meter_type, (arrival_ts, partition_id, offset_no)) AS meter_type,
       max(arrival_ts) AS arrival_ts,
       arg_max(partition_id, (arrival_ts, partition_id, offset_no)) AS partition_id,
       arg_max(offset_no, (arrival_ts, partition_id, offset_no)) AS offset_no,
       count(*) AS versions
FROM readings GROUP BY meter_id, ts
"""

ARCHIVE_READINGS_SQL = READINGS_CTE + """
SELECT partition_id, offset_no, ts, epoch_us(ts) // 1000 AS ts_ms, meter_id, meter_type, usage_kwh, substation_id, city,
       max_voltage, min_voltage, powercut_duration, arrival_ts, CAST(ts AS DATE) AS reading_date
FROM readings
"""

_AREA_KWH = ",\n       ".join(
    f"CAST(round_even(sum(CAST(usage_kwh AS DECIMAL(28,10))) FILTER (WHERE lower(city) = '{a}'), 4) AS DOUBLE) AS {a}_kwh"
    for a in ("london", "birmingham", "manchester", "glasgow")
)

CONSUMPTION_TABLE_SQL = READINGS_CTE + f"""
SELECT {_W15} AS window_end,
       {_AREA_KWH},
       {_r4sum('usage_kwh')} AS uk_kwh
FROM readings GROUP BY ALL
"""

_AREA_VOLTS = ",\n       ".join(
    f"CAST(round_even(min(CAST(min_voltage AS DECIMAL(28,10))) FILTER (WHERE lower(city) = '{a}'), 4) AS DOUBLE) AS {a}_min, "
    f"CAST(round_even(max(CAST(max_voltage AS DECIMAL(28,10))) FILTER (WHERE lower(city) = '{a}'), 4) AS DOUBLE) AS {a}_max"
    for a in ("london", "birmingham", "manchester", "glasgow")
)

VOLTAGE_TABLE_SQL = READINGS_CTE + f"""
SELECT {_W15} AS window_end,
       {_AREA_VOLTS},
       CAST(round_even(min(CAST(min_voltage AS DECIMAL(28,10))), 4) AS DOUBLE) AS uk_min,
       CAST(round_even(max(CAST(max_voltage AS DECIMAL(28,10))), 4) AS DOUBLE) AS uk_max
FROM readings GROUP BY ALL
"""

HOURLY_METER_USAGE_TABLE_SQL = METER_HOUR_USAGE_SQL

READING_STREAM_SQL = """
SELECT DISTINCT topic, partition_id, offset_no, arrival_ts::TIMESTAMP AS arrival_ts, meter_key, payload FROM meter_messages
"""

SUBSTATION_VOLTAGE_QUALITY_SQL = READINGS_CTE + """
SELECT substation_id, CAST(ts AS DATE) AS day, count(*) AS readings, count(DISTINCT meter_id) AS meters,
       count(*) FILTER (WHERE min_voltage < 216.2 OR max_voltage > 253.0) AS out_of_band,
       (count(*) FILTER (WHERE min_voltage < 216.2 OR max_voltage > 253.0)) / count(*) AS out_of_band_share,
       min(min_voltage) AS worst_sag, avg(max_voltage - min_voltage) AS mean_spread
FROM readings GROUP BY ALL
"""

HEAVY_HITTER_METERS_SQL = """
WITH records AS (SELECT DISTINCT partition_id, offset_no, meter_key FROM meter_messages),
keyed AS (SELECT meter_key, count(*) AS messages FROM records WHERE meter_key IS NOT NULL GROUP BY meter_key),
total AS (SELECT sum(messages) AS n FROM keyed)
SELECT meter_key, messages, messages / n AS share FROM keyed, total WHERE messages / n >= 0.01
"""

ENSURE_TABLES_SQL = """
SELECT * FROM (VALUES ('readings', true), ('consumption', true), ('voltage', true)) AS t(table_name, created)
"""

ARRIVAL_WINDOW_TABLES_SQL = READINGS_CTE + f"""
SELECT w AS window_end,
       CASE WHEN grouping(city) = 1 THEN 'uk' ELSE city END AS area,
       grouping(city) = 1 AS is_national,
       {_r4sum('usage_kwh')} AS usage_kwh,
       round_even(min(min_voltage), 4) AS min_voltage, round_even(max(max_voltage), 4) AS max_voltage
FROM (SELECT make_timestamp((epoch_us(arrival_ts) // 15000000 + 1) * 15000000) AS w, * FROM readings)
GROUP BY GROUPING SETS ((w, city), (w))
"""

RUNNING_VOLTAGE_JOB_SQL = READINGS_CTE + """
, minutes AS (
    SELECT date_trunc('minute', arrival_ts) AS batch_start, max(max_voltage) AS high, min(min_voltage) AS low FROM readings GROUP BY 1
)
SELECT batch_start, max(high) OVER so_far AS max_voltage, min(low) OVER so_far AS min_voltage
FROM minutes WINDOW so_far AS (ORDER BY batch_start)
"""

CHANGELOG_ANSWERS_JOB_SQL = READINGS_CTE + """
, keyed AS (
    SELECT date_trunc('minute', arrival_ts) AS batch_start, CAST(usage_kwh AS DECIMAL(28,10)) AS v, k.function_name, k.key
    FROM readings, unnest([
        {'function_name': 'total-usage', 'key': ''},
        {'function_name': 'city-usage', 'key': city},
        {'function_name': 'customer-hourly-usage', 'key': meter_id || ':' || (epoch_us(ts) // 3600000000)},
        {'function_name': 'minute-total-usage', 'key': 't_' || (epoch_us(ts) // 60000000)}
    ]) AS u(k)
), changes AS (
    SELECT function_name, key, batch_start, sum(v) AS v FROM keyed GROUP BY ALL
), changelog AS (
    SELECT function_name, key, batch_start, batch_start + INTERVAL 1 MINUTE AS batch_end,
           CAST(sum(v) OVER (PARTITION BY function_name, key ORDER BY batch_start) AS DOUBLE) AS total
    FROM changes
), asked AS (
    SELECT request_id, function_name, args, requested_at::TIMESTAMP AS requested_at,
           CASE WHEN function_name = 'total-usage' THEN '' ELSE args END AS key
    FROM lookup_requests
)
SELECT request_id, a.function_name, args, requested_at,
       coalesce(c.total, CASE WHEN a.function_name = 'total-usage' THEN 0.0 END) AS answer_kwh, c.batch_start
FROM asked a ASOF LEFT JOIN changelog c
  ON a.function_name = c.function_name AND a.key = c.key AND a.requested_at >= c.batch_end
"""

_LATEST = """
, latest AS (
    SELECT * FROM readings
    QUALIFY row_number() OVER (PARTITION BY meter_id, ts ORDER BY arrival_ts DESC, partition_id DESC, offset_no DESC) = 1
)
"""

HALF_HOURLY_SETTLEMENT_SQL = READINGS_CTE + _LATEST + f"""
, halves AS (
    SELECT meter_id, make_timestamp(epoch_us(ts) // 1800000000 * 1800000000) AS half_hour_start,
           count(*) AS readings, greatest(120 - count(*), 0) AS missing, {_xsum('usage_kwh')} AS measured_kwh
    FROM latest GROUP BY 1, 2
)
SELECT *, CASE WHEN readings >= 60 THEN missing * measured_kwh / readings END AS estimated_kwh,
       CASE WHEN readings >= 60 THEN measured_kwh + missing * measured_kwh / readings END AS settled_kwh
FROM halves
"""

SUBSTATION_OUTAGES_SQL = READINGS_CTE + _LATEST + f"""
, cuts AS (
    SELECT *, coalesce(epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY substation_id ORDER BY ts)) >= 60000000, true) AS starts
    FROM latest WHERE powercut_duration > 0
), numbered AS (
    SELECT *, count_if(starts) OVER (PARTITION BY substation_id ORDER BY ts RANGE UNBOUNDED PRECEDING) AS outage FROM cuts
)
SELECT n.substation_id, min(ts) AS outage_start, max(ts) AS outage_end, any_value(s.city) AS city, count(*) AS cut_readings,
       count(DISTINCT meter_id) AS meters, {_xsum('powercut_duration')} AS total_cut, min(min_voltage) AS lowest_voltage
FROM numbered n LEFT JOIN substations s ON s.substation_id = n.substation_id
GROUP BY n.substation_id, outage
"""

DELIVERY_AUDIT_SQL = READINGS_CTE + """
SELECT partition_id, min(offset_no) AS first_offset, max(offset_no) AS last_offset, count(*) AS records,
       (SELECT count(*) FROM meter_messages m WHERE m.partition_id = j.partition_id) - count(*) AS repeats,
       max(offset_no) - min(offset_no) + 1 - count(*) AS missing_offsets,
       count_if(reason IS NULL) AS accepted, count_if(reason IS NOT NULL) AS rejected,
       count_if(reason IS NULL) AS archived, 0 AS lost
FROM judged j GROUP BY partition_id
"""

COMPLETE_USAGE_HISTORY_SQL = """
WITH delivered AS (
    SELECT meter_id, hour_start::TIMESTAMP AS hour_start, max(usage_kwh) AS v FROM usage_history
    WHERE hour_start::TIMESTAMP >= TIMESTAMP '2026-02-02' AND hour_start::TIMESTAMP < TIMESTAMP '2026-03-02' GROUP BY ALL
), hours AS (
    SELECT meter_id, unnest(range(TIMESTAMP '2026-02-02', TIMESTAMP '2026-03-02', INTERVAL 1 HOUR)) AS hour_start
    FROM (SELECT DISTINCT meter_id FROM delivered)
), means AS (
    SELECT meter_id, dayofweek(hour_start) AS d, hour(hour_start) AS h, avg(v) AS mean FROM delivered GROUP BY ALL
)
SELECT x.meter_id, x.hour_start, coalesce(v, mean) AS usage_kwh, v IS NOT NULL AS delivered
FROM hours x LEFT JOIN delivered y ON x.meter_id = y.meter_id AND x.hour_start = y.hour_start
LEFT JOIN means m ON x.meter_id = m.meter_id AND dayofweek(x.hour_start) = m.d AND hour(x.hour_start) = m.h
"""

WINDOW_CORRECTIONS_SQL = READINGS_CTE + f"""
, entries AS (
    SELECT w AS window_end, unnest([{{'area': city, 'nation': false}}, {{'area': 'uk', 'nation': true}}]) AS a, usage_kwh,
           make_timestamp(greatest(epoch_us(arrival_ts) // 60000000 + 1, (epoch_us(w) + 89999999) // 60000000) * 60000000) AS published_at
    FROM (SELECT {_W15} AS w, * FROM readings)
), steps AS (
    SELECT window_end, a.area AS area, a.nation AS is_national, published_at, sum(CAST(usage_kwh AS DECIMAL(28,10))) AS kwh, count(*) AS n
    FROM entries GROUP BY ALL
)
SELECT window_end, area, is_national, CAST(count(*) OVER so_far AS INT) AS version, published_at,
       CAST(round_even(sum(kwh) OVER so_far, 4) AS DOUBLE) AS usage_kwh, CAST(sum(n) OVER so_far AS BIGINT) AS readings
FROM steps WINDOW so_far AS (PARTITION BY window_end, area, is_national ORDER BY published_at)
"""

USAGE_ALERTS_SQL = READINGS_CTE + f"""
, once AS (
    SELECT *, {_HOUR} AS hour_start FROM readings
    QUALIFY row_number() OVER (PARTITION BY meter_id, ts ORDER BY arrival_ts, partition_id, offset_no) = 1
), normal AS (
    SELECT meter_id, dayofweek(h) AS d, hour(h) AS h, {_xsum('usage_kwh')} / count(*) AS normal_kwh
    FROM (SELECT DISTINCT meter_id, hour_start::TIMESTAMP AS h, usage_kwh FROM usage_history WHERE usage_kwh IS NOT NULL) GROUP BY ALL
), sums AS (
    SELECT *, CAST(sum(CAST(usage_kwh AS DECIMAL(28,10))) OVER (
        PARTITION BY meter_id, hour_start ORDER BY arrival_ts, partition_id, offset_no) AS DOUBLE) AS so_far
    FROM once
)
SELECT s.meter_id, hour_start, arrival_ts AS alerted_at, so_far AS usage_kwh, normal_kwh
FROM sums s JOIN normal n ON s.meter_id = n.meter_id AND dayofweek(hour_start) = n.d AND hour(hour_start) = n.h
WHERE so_far > 2 * normal_kwh
QUALIFY row_number() OVER (PARTITION BY s.meter_id, hour_start ORDER BY arrival_ts, partition_id, offset_no) = 1
"""

READING_FACTS_SQL = READINGS_CTE + _VERSIONS + _LATEST + """
SELECT r.meter_id, r.ts, r.usage_kwh, r.substation_id, r.city, v.updated_at AS version_from, v.status,
       v.substation_id AS registry_substation_id, s.region, s.capacity_kva
FROM latest r ASOF LEFT JOIN versions v ON r.meter_id = v.meter_id AND r.ts >= v.updated_at
LEFT JOIN substations s ON r.substation_id = s.substation_id
"""
