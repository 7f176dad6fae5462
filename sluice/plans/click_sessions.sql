-- Visits of each user: a click half an hour or more after the one before starts a new one.
WITH trimmed AS (
  SELECT id, trim(timestamp, E' \t\n\r\x0B\x0C') AS t FROM click_log
), timed AS (
  SELECT id, coalesce(try_strptime(replace(t, 'T', ' '), '%Y-%m-%d %H:%M:%S.%f'),
                      try_strptime(replace(t, 'T', ' '), '%Y-%m-%d %H:%M:%S'),
                      try_strptime(t, '%Y-%m-%d')) AS clicked_at
  FROM trimmed
  WHERE regexp_full_match(t, '\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?)?')
), marked AS (
  SELECT id, clicked_at, CASE WHEN clicked_at - lag(clicked_at) OVER (PARTITION BY id ORDER BY clicked_at) < INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS begins
  FROM timed WHERE clicked_at IS NOT NULL
), numbered AS (
  SELECT id, clicked_at, sum(begins) OVER (PARTITION BY id ORDER BY clicked_at ROWS UNBOUNDED PRECEDING) AS visit FROM marked
)
SELECT id, min(clicked_at) AS visit_start, max(clicked_at) AS visit_end, count(*) AS clicks
FROM numbered
GROUP BY id, visit
