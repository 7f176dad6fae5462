-- Clicks per six-hour slot. A time is a date, or a date and time with a
-- space or 'T' and an optional fraction, after trimming white space; anything
-- else (and any impossible date) counts as 'Invalid timestamp'.
WITH trimmed AS (
  SELECT trim(timestamp, E' \t\n\r\x0B\x0C') AS t FROM click_log
), parsed AS (
  SELECT CASE WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?)?')
              THEN coalesce(try_strptime(replace(t, 'T', ' '), '%Y-%m-%d %H:%M:%S.%f'),
                            try_strptime(replace(t, 'T', ' '), '%Y-%m-%d %H:%M:%S'),
                            try_strptime(t, '%Y-%m-%d'))
         END AS ts
  FROM trimmed
)
SELECT CASE
         WHEN ts IS NULL THEN 'Invalid timestamp'
         WHEN hour(ts) < 6 THEN '00-06'
         WHEN hour(ts) < 12 THEN '06-12'
         WHEN hour(ts) < 18 THEN '12-18'
         ELSE '18-24'
       END AS time_interval,
       count(*) AS count
FROM parsed
GROUP BY 1
ORDER BY 1
