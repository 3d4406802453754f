"""Reference SQL (DuckDB dialect) for the history jobs.

Each constant states in plain SQL, over the landed tables registered as
views under their names, what the job of the same name returns.  The tests
compare the Spark jobs with them.  Times are compared as UTC wall-clock
values.
"""

# Final revision of each segment window: greatest epoch, then latest insert.
LAST_REVISION = """
SELECT segment_id, window_start, window_end, avg_speed, vehicle_count, status, processing_time, epoch
FROM (
  SELECT segment_id, window_start AT TIME ZONE 'UTC' AS window_start,
         window_end AT TIME ZONE 'UTC' AS window_end, avg_speed, vehicle_count, status,
         processing_time AT TIME ZONE 'UTC' AS processing_time, epoch,
         row_number() OVER (PARTITION BY segment_id, window_start
                            ORDER BY epoch DESC, processing_time DESC) AS rn
  FROM window_history WHERE window_start IS NOT NULL)
WHERE rn = 1
"""

_ROLLUP = """
WITH rows AS ({source})
SELECT date_trunc('{level}', window_start) AS agg_time, segment_id, status,
       round_even(avg(avg_speed::DOUBLE) * 100, 0) / 100 AS avg_speed_agg,
       sum(vehicle_count)::BIGINT AS total_vehicles
FROM rows
WHERE window_start >= TIMESTAMP '{start}' AND window_end <= TIMESTAMP '{end}'
GROUP BY ALL
ORDER BY agg_time, segment_id, status
"""

ALL_REVISIONS = """
SELECT segment_id, window_start AT TIME ZONE 'UTC' AS window_start,
       window_end AT TIME ZONE 'UTC' AS window_end, avg_speed, vehicle_count, status
FROM window_history WHERE window_start IS NOT NULL
"""

# History summaries by minute, hour and day, over last revisions.
ROLLUP_MINUTE = _ROLLUP.format(source=LAST_REVISION, level="minute",
                               start="2026-02-27 06:00:00", end="2026-02-27 18:00:00")
ROLLUP_HOUR = _ROLLUP.format(source=LAST_REVISION, level="hour",
                             start="2026-01-01 00:00:00", end="2026-02-01 00:00:00")
ROLLUP_DAY = _ROLLUP.format(source=LAST_REVISION, level="day",
                            start="2025-11-01 00:00:00", end="2026-03-01 00:00:00")
# The hourly summary over every stored revision and replay.
ROLLUP_ALL_REVISIONS = _ROLLUP.format(source=ALL_REVISIONS, level="hour",
                                      start="2026-01-01 00:00:00", end="2026-02-01 00:00:00")

# History rows wholly inside 2026-02-20 .. 2026-02-22.
TIME_RANGE = """
SELECT segment_id, window_start AT TIME ZONE 'UTC' AS window_start,
       window_end AT TIME ZONE 'UTC' AS window_end, avg_speed, vehicle_count, status,
       processing_time AT TIME ZONE 'UTC' AS processing_time, epoch
FROM window_history
WHERE window_start AT TIME ZONE 'UTC' >= TIMESTAMP '2026-02-20 00:00:00'
  AND window_end AT TIME ZONE 'UTC' <= TIMESTAMP '2026-02-22 00:00:00'
"""

# Archive and month keys of each window start.
PARTITION_KEYS = """
SELECT segment_id, window_start AT TIME ZONE 'UTC' AS window_start, epoch,
       year(window_start AT TIME ZONE 'UTC')::INT AS year, month(window_start AT TIME ZONE 'UTC')::INT AS month,
       day(window_start AT TIME ZONE 'UTC')::INT AS day, hour(window_start AT TIME ZONE 'UTC')::INT AS hour,
       (year(window_start AT TIME ZONE 'UTC') * 100 + month(window_start AT TIME ZONE 'UTC'))::INT AS yyyymm
FROM window_history WHERE window_start IS NOT NULL
"""

# Per segment and day: windows by status and the congested share.
CONGESTION_SHARE_DAILY = f"""
SELECT segment_id, CAST(window_start AS DATE) AS day, count(*) AS windows,
       count(*) FILTER (WHERE status = 'clear') AS clear,
       count(*) FILTER (WHERE status = 'slow') AS slow,
       count(*) FILTER (WHERE status = 'congested') AS congested,
       count(*) FILTER (WHERE status IS NULL) AS unlabelled,
       (count(*) FILTER (WHERE status = 'congested'))::DOUBLE / count(*) AS congested_share
FROM ({LAST_REVISION}) GROUP BY ALL
"""

# Status changes between windows one slide (30 s) apart.
STATUS_TRANSITIONS = f"""
WITH last AS ({LAST_REVISION})
SELECT a.segment_id, a.status AS from_status, b.status AS to_status, count(*) AS transitions
FROM last a JOIN last b ON a.segment_id = b.segment_id
 AND b.window_start = a.window_start + INTERVAL 30 SECOND
WHERE a.status IS DISTINCT FROM b.status
GROUP BY ALL
"""
