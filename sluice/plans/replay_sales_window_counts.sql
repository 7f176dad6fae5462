-- Purchases whose time parses exactly, counted in both 10-second windows
-- (starting every 5 seconds) that contain each.
WITH events AS (
  SELECT try_strptime(timestamp, '%Y-%m-%d %H:%M:%S') AS ts
  FROM purchase_log
  WHERE regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
), starts AS (
  SELECT (epoch_us(ts) // 5000000) * 5000000 AS s FROM events WHERE ts IS NOT NULL
  UNION ALL
  SELECT (epoch_us(ts) // 5000000) * 5000000 - 5000000 FROM events WHERE ts IS NOT NULL
)
SELECT make_timestamp(s) AS window_start, make_timestamp(s + 10000000) AS window_end, count(*) AS record_count
FROM starts GROUP BY s
