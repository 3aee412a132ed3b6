WITH events AS (
  SELECT row_number() OVER () AS n, table_name, CAST(date_trunc('week', process_date) AS DATE) AS week, json_keys(record_data) AS keys
  FROM pos_staging WHERE json_valid(record_data) AND json_type(record_data) = 'OBJECT'
), spelled AS (
  SELECT DISTINCT n, table_name, week, key, translate(key, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ_', 'abcdefghijklmnopqrstuvwxyz') AS field
  FROM (SELECT n, table_name, week, unnest(keys) AS key FROM events)
), usual AS (
  SELECT table_name, field, first(key ORDER BY rows DESC, key) AS usual
  FROM (SELECT table_name, field, key, count(*) AS rows FROM spelled GROUP BY ALL) GROUP BY ALL
), odd AS (
  SELECT n, key FROM spelled s JOIN usual u ON s.table_name IS NOT DISTINCT FROM u.table_name AND s.field = u.field AND s.key <> u.usual
)
SELECT table_name, week, count(DISTINCT n) AS payloads, count(DISTINCT n) FILTER (key IS NOT NULL) AS drifted,
  count(DISTINCT n) FILTER (key IS NOT NULL) / count(DISTINCT n) AS drifted_share,
  coalesce(list_sort(list(DISTINCT key) FILTER (key IS NOT NULL)), []) AS unusual_keys
FROM events LEFT JOIN odd USING (n) GROUP BY table_name, week
