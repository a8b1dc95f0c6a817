"""Reference SQL (DuckDB dialect) for the gauge queries, used as test oracles.

Each constant states what the query of the same name returns, over views
named after the landed tables. The SQL is independent of the Spark plans:
it uses whole-gauge windows, not blocks.
"""

CLEAN_READINGS_CTE = r"""
typed AS (
  SELECT line_no, station_code,
    CASE WHEN regexp_full_match(regexp_replace(date_level, '^\s+|\s+$', '', 'g'),
           '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:?\d{2})?')
         THEN TRY_CAST(replace(substr(regexp_replace(date_level, '^\s+|\s+$', '', 'g'), 1, 19), 'T', ' ') AS TIMESTAMP) END AS ts,
    CASE WHEN regexp_full_match(regexp_replace(level, '^\s+|\s+$', '', 'g'), '[+-]?(\d+(\.\d*)?|\.\d+)')
         THEN TRY_CAST(regexp_replace(level, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS level,
    CASE WHEN regexp_full_match(regexp_replace(rain, '^\s+|\s+$', '', 'g'), '[+-]?(\d+(\.\d*)?|\.\d+)')
         THEN TRY_CAST(regexp_replace(rain, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS rain,
    CASE WHEN regexp_full_match(regexp_replace(date_rain, '^\s+|\s+$', '', 'g'),
           '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:?\d{2})?')
         THEN TRY_CAST(replace(substr(regexp_replace(date_rain, '^\s+|\s+$', '', 'g'), 1, 19), 'T', ' ') AS TIMESTAMP) END AS rain_ts
  FROM gauge_history
),
clean AS (
  SELECT station_code, ts, level, coalesce(rain, 0.0) AS rain, line_no AS seq
  FROM typed WHERE ts IS NOT NULL AND level IS NOT NULL
)"""

CLEAN_READINGS_SQL = f"WITH {CLEAN_READINGS_CTE} SELECT * FROM clean"

ALERT_LEVELS_SQL = f"""WITH {CLEAN_READINGS_CTE}
SELECT seq, station_code, level,
  CASE WHEN level < 5 THEN 'normal' WHEN level < 6 THEN 'watch' WHEN level < 9 THEN 'warning' ELSE 'critical' END AS alert_forecast,
  CASE WHEN level < 3 THEN 'normal' WHEN level < 4 THEN 'watch' WHEN level < 5 THEN 'warning' ELSE 'critical' END AS alert_dashboard
FROM clean"""

LATEST_READINGS_SQL = f"""WITH {CLEAN_READINGS_CTE},
lv AS (SELECT station_code, arg_max(level, (ts, line_no)) AS level, max(ts) AS level_time
       FROM typed WHERE ts IS NOT NULL AND level IS NOT NULL GROUP BY 1),
rn AS (SELECT station_code, arg_max(rain, (ts, line_no)) AS rain,
              arg_max(rain_ts, (ts, line_no)) AS rain_time
       FROM typed WHERE ts IS NOT NULL AND rain IS NOT NULL GROUP BY 1),
st AS (SELECT DISTINCT station_code FROM gauge_history)
SELECT st.station_code, lv.level, lv.level_time, rn.rain, rn.rain_time
FROM st LEFT JOIN lv USING (station_code) LEFT JOIN rn USING (station_code)"""

DATASET_SUMMARY_SQL = f"""WITH {CLEAN_READINGS_CTE},
lv AS (SELECT station_code, arg_max(level, (ts, line_no)) AS latest_level, max(ts) AS latest_time
       FROM typed WHERE ts IS NOT NULL AND level IS NOT NULL GROUP BY 1)
SELECT station_code, count(*) AS total_lines, count(level) AS level_count,
       any_value(latest_level) AS latest_level, any_value(latest_time) AS latest_time
FROM typed LEFT JOIN lv USING (station_code) GROUP BY station_code"""

SERIES_PROFILE_SQL = f"""WITH {CLEAN_READINGS_CTE}
SELECT station_code, count(*) AS rows, min(ts) AS first_ts, max(ts) AS last_ts,
  min(level) AS min_level, max(level) AS max_level,
  arg_max(level, (ts, seq)) AS latest_level,
  CASE WHEN arg_max(level, (ts, seq)) < 5 THEN 'normal' WHEN arg_max(level, (ts, seq)) < 6 THEN 'watch'
       WHEN arg_max(level, (ts, seq)) < 9 THEN 'warning' ELSE 'critical' END AS latest_alert
FROM clean GROUP BY station_code"""

LAST_N_READINGS_SQL = f"""WITH {CLEAN_READINGS_CTE},
r AS (SELECT *, row_number() OVER (PARTITION BY station_code ORDER BY ts DESC, seq DESC) AS rank FROM clean)
SELECT station_code, CAST(rank AS INTEGER) AS rank, ts, level, rain, seq FROM r WHERE rank <= 72"""

HISTORY_SUFFICIENCY_SQL = f"""WITH {CLEAN_READINGS_CTE}
SELECT station_code, count(*) AS rows, count(*) >= 72 AS can_predict,
  count(*) >= 122 AS can_train, count(*) >= 172 AS can_run_training
FROM clean GROUP BY station_code"""

_W = "OVER (PARTITION BY station_code ORDER BY ts, seq)"

FEATURES_CTE = f"""{CLEAN_READINGS_CTE},
feat AS (
  SELECT station_code, seq, ts, level, rain,
    coalesce(lag(level, 1) {_W}, avg(level) OVER (PARTITION BY station_code)) AS level_lag_1h,
    coalesce(lag(level, 2) {_W}, avg(level) OVER (PARTITION BY station_code)) AS level_lag_2h,
    coalesce(lag(level, 3) {_W}, avg(level) OVER (PARTITION BY station_code)) AS level_lag_3h,
    coalesce(lag(level, 6) {_W}, avg(level) OVER (PARTITION BY station_code)) AS level_lag_6h,
    coalesce(lag(level, 12) {_W}, avg(level) OVER (PARTITION BY station_code)) AS level_lag_12h,
    coalesce(lag(level, 24) {_W}, avg(level) OVER (PARTITION BY station_code)) AS level_lag_24h,
    coalesce(level - lag(level, 1) {_W}, 0.0) AS level_change_1h,
    coalesce(level - lag(level, 6) {_W}, 0.0) AS level_change_6h,
    coalesce(level - lag(level, 24) {_W}, 0.0) AS level_change_24h,
    avg(level) OVER (PARTITION BY station_code ORDER BY ts, seq ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS level_mean_12h,
    avg(level) OVER (PARTITION BY station_code ORDER BY ts, seq ROWS BETWEEN 23 PRECEDING AND CURRENT ROW) AS level_mean_24h,
    coalesce(lag(rain, 1) {_W}, 0.0) AS rain_lag_1h,
    coalesce(lag(rain, 3) {_W}, 0.0) AS rain_lag_3h,
    coalesce(lag(rain, 6) {_W}, 0.0) AS rain_lag_6h,
    coalesce(lag(rain, 12) {_W}, 0.0) AS rain_lag_12h,
    coalesce(lag(rain, 24) {_W}, 0.0) AS rain_lag_24h,
    sum(rain) OVER (PARTITION BY station_code ORDER BY ts, seq ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS rain_sum_6h,
    sum(rain) OVER (PARTITION BY station_code ORDER BY ts, seq ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS rain_sum_12h,
    sum(rain) OVER (PARTITION BY station_code ORDER BY ts, seq ROWS BETWEEN 23 PRECEDING AND CURRENT ROW) AS rain_sum_24h,
    sum(rain) OVER (PARTITION BY station_code ORDER BY ts, seq ROWS BETWEEN 47 PRECEDING AND CURRENT ROW) AS rain_sum_48h,
    CAST(rain > 10 AS INTEGER) AS is_heavy_rain,
    CAST(rain > 25 AS INTEGER) AS is_extreme_rain,
    CAST(hour(ts) AS INTEGER) AS hour,
    CAST(month(ts) AS INTEGER) AS month,
    CAST(month(ts) BETWEEN 6 AND 9 AS INTEGER) AS is_monsoon,
    CASE WHEN level > 3.0 THEN rain ELSE 0.0 END AS rain_when_high,
    CAST(rain > 10 AND month(ts) BETWEEN 6 AND 9 AS INTEGER) AS heavy_rain_monsoon,
    CAST(level > 5.0 AS INTEGER) AS is_above_normal,
    CAST(level > 6.0 AS INTEGER) AS is_above_watch
  FROM clean
)"""

LEVEL_LAGS_SQL = f"""WITH {FEATURES_CTE}
SELECT station_code, seq, level_lag_1h, level_lag_2h, level_lag_3h, level_lag_6h, level_lag_12h, level_lag_24h FROM feat"""
LEVEL_CHANGES_SQL = f"""WITH {FEATURES_CTE}
SELECT station_code, seq, level_change_1h, level_change_6h, level_change_24h FROM feat"""
LEVEL_MEANS_SQL = f"""WITH {FEATURES_CTE}
SELECT station_code, seq, level_mean_12h, level_mean_24h FROM feat"""
RAIN_LAGS_SQL = f"""WITH {FEATURES_CTE}
SELECT station_code, seq, rain_lag_1h, rain_lag_3h, rain_lag_6h, rain_lag_12h, rain_lag_24h FROM feat"""
RAIN_SUMS_SQL = f"""WITH {FEATURES_CTE}
SELECT station_code, seq, rain_sum_6h, rain_sum_12h, rain_sum_24h, rain_sum_48h FROM feat"""
CALENDAR_FEATURES_SQL = f"""WITH {FEATURES_CTE} SELECT seq, hour, month, is_monsoon FROM feat"""
RAIN_FLAGS_SQL = f"""WITH {FEATURES_CTE} SELECT seq, is_heavy_rain, is_extreme_rain FROM feat"""
INTERACTION_FEATURES_SQL = f"""WITH {FEATURES_CTE} SELECT seq, rain_when_high, heavy_rain_monsoon FROM feat"""
LEVEL_FLAGS_SQL = f"""WITH {FEATURES_CTE} SELECT seq, is_above_normal, is_above_watch FROM feat"""
