"""Reference SQL (DuckDB dialect) for the feed queries, used as test oracles."""

from riverline.plans.gauge_sql import CLEAN_READINGS_CTE

FEED_CTE = r"""
resp AS (SELECT DISTINCT * FROM feed_responses),
rec AS (
  SELECT response_id, fetched_at, station_code AS requested_code,
         unnest(from_json(body, '[{"id":{"stationCode":"VARCHAR","datatypeCode":"VARCHAR","dataTime":"VARCHAR"},"dataValue":"VARCHAR"}]')) AS e,
         generate_subscripts(from_json(body, '[{"id":{"stationCode":"VARCHAR","datatypeCode":"VARCHAR","dataTime":"VARCHAR"},"dataValue":"VARCHAR"}]'), 1) AS position
  FROM resp WHERE body IS NOT NULL AND json_valid(body) AND json_type(body) = 'ARRAY'
),
parsed AS (
  SELECT response_id, CAST(position AS INTEGER) AS position, fetched_at, requested_code,
    e.id.stationCode AS station_code, e.id.datatypeCode AS datatype, e.id.dataTime AS raw_time,
    CASE
      WHEN e.id.dataTime LIKE '%T%' AND length(e.id.dataTime) > 15 THEN
        CASE WHEN regexp_full_match(substr(e.id.dataTime, 1, 19), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}')
             THEN TRY_CAST(replace(substr(e.id.dataTime, 1, 19), 'T', ' ') AS TIMESTAMP) END
      WHEN regexp_full_match(e.id.dataTime, '\d{11,}') THEN
        CASE WHEN TRY_CAST(e.id.dataTime AS BIGINT) <= 253402300799999 THEN
          TIMESTAMP '1970-01-01 00:00:00' + to_seconds(CAST(TRY_CAST(e.id.dataTime AS BIGINT) // 1000 AS BIGINT) + 19800) END
    END AS ts,
    CASE WHEN regexp_full_match(regexp_replace(e.dataValue, '^\s+|\s+$', '', 'g'), '[+-]?(\d+(\.\d*)?|\.\d+)')
         THEN TRY_CAST(regexp_replace(e.dataValue, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS value
  FROM rec
)"""

PARSE_GAUGE_FEED_SQL = f"""WITH {FEED_CTE}
SELECT response_id, position, fetched_at, requested_code, station_code, datatype, ts, value FROM parsed"""

NORMALIZE_TIMESTAMPS_SQL = f"""WITH {FEED_CTE}
SELECT DISTINCT raw_time AS raw, ts FROM parsed WHERE raw_time IS NOT NULL"""

FILTER_GAUGE_FEED_SQL = f"""WITH {FEED_CTE}
SELECT response_id, position, fetched_at, station_code, ts, value FROM parsed
WHERE datatype = 'HHS' AND regexp_replace(station_code, '^\\s+|\\s+$', '', 'g') = regexp_replace(requested_code, '^\\s+|\\s+$', '', 'g')
  AND value IS NOT NULL"""

_KNOWN = """known AS (SELECT DISTINCT station_code, ts FROM typed WHERE ts IS NOT NULL)"""

NEW_READINGS_SQL = f"""WITH {FEED_CTE}, {CLEAN_READINGS_CTE}, {_KNOWN},
cand AS (SELECT * FROM parsed WHERE datatype = 'HHS' AND ts IS NOT NULL
   AND regexp_replace(station_code, '^\\s+|\\s+$', '', 'g') = regexp_replace(requested_code, '^\\s+|\\s+$', '', 'g')),
k AS (SELECT station_code, ts,
        arg_min(value, (fetched_at, response_id, position)) FILTER (WHERE value IS NOT NULL) AS level
      FROM cand GROUP BY 1, 2),
r AS (SELECT k.*,
  CASE WHEN level IS NULL THEN 'no valid data'
       WHEN EXISTS (SELECT 1 FROM known WHERE known.station_code = k.station_code AND known.ts = k.ts) THEN 'duplicate timestamp'
       WHEN NOT EXISTS (SELECT 1 FROM known WHERE known.station_code = k.station_code) THEN 'new dataset'
       ELSE 'new timestamp' END AS reason FROM k)
SELECT station_code, ts, level, reason, reason IN ('new dataset', 'new timestamp') AS accepted FROM r"""

INGEST_GAUGE_FEED_SQL = f"""WITH {FEED_CTE}, {CLEAN_READINGS_CTE}, {_KNOWN},
cand AS (SELECT * FROM parsed WHERE datatype = 'HHS' AND ts IS NOT NULL AND value IS NOT NULL
   AND regexp_replace(station_code, '^\\s+|\\s+$', '', 'g') = regexp_replace(requested_code, '^\\s+|\\s+$', '', 'g')),
k AS (SELECT station_code, ts, arg_min(value, (fetched_at, response_id, position)) AS level,
        arg_min(response_id, (fetched_at, response_id, position)) AS response_id FROM cand GROUP BY 1, 2)
SELECT * FROM k WHERE NOT EXISTS (SELECT 1 FROM known WHERE known.station_code = k.station_code AND known.ts = k.ts)"""

MERGE_READINGS_SQL = f"""WITH {FEED_CTE}, {CLEAN_READINGS_CTE},
fed AS (SELECT * FROM parsed WHERE datatype = 'HHS' AND value IS NOT NULL AND ts IS NOT NULL
   AND regexp_replace(station_code, '^\\s+|\\s+$', '', 'g') = regexp_replace(requested_code, '^\\s+|\\s+$', '', 'g')),
allr AS (
  SELECT station_code, ts, level, rain, 0 AS src, seq AS line_no, NULL::TIMESTAMP AS fetched_at, NULL::BIGINT AS response_id, NULL::INTEGER AS position FROM clean
  UNION ALL
  SELECT station_code, ts, value, NULL::DOUBLE, 1, NULL, fetched_at, response_id, position FROM fed)
SELECT station_code, ts, w.l AS level, w.r AS rain FROM (
  SELECT station_code, ts, arg_max({{'l': level, 'r': rain}}, (src, coalesce(line_no, 0), coalesce(fetched_at, TIMESTAMP '1900-01-01'), coalesce(response_id, 0), coalesce(position, 0))) AS w
  FROM allr GROUP BY 1, 2)"""
