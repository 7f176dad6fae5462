-- Calendar days missing between consecutive dates of each company.
WITH merged AS (
  SELECT seq, regexp_replace(file_name, '\.csv$', '') AS company, timestamp, open, high, low, close, volume
  FROM tick_bars
), prepared AS (
  SELECT seq, company,
         CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}')
                THEN try_strptime(replace(timestamp, 'T', ' '), '%Y-%m-%d %H:%M:%S')
              WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}')
                THEN try_strptime(timestamp, '%Y-%m-%d %H:%M') END AS timestamp,
         open, high, low, close, volume
  FROM merged
  WHERE company IS NOT NULL
    AND timestamp IS NOT NULL AND timestamp NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None')
    AND open IS NOT NULL AND NOT isnan(open) AND high IS NOT NULL AND NOT isnan(high)
    AND low IS NOT NULL AND NOT isnan(low) AND close IS NOT NULL AND NOT isnan(close)
    AND volume IS NOT NULL AND NOT isnan(volume)
    AND close > 0 AND volume > 0
), days AS (
  SELECT DISTINCT company, CAST(timestamp AS DATE) AS day FROM prepared WHERE timestamp IS NOT NULL
), paired AS (
  SELECT company, day, lag(day) OVER (PARTITION BY company ORDER BY day) AS prev_day FROM days
)
SELECT company, CAST(prev_day + 1 AS DATE) AS gap_start, CAST(day - 1 AS DATE) AS gap_end,
       CAST(date_diff('day', prev_day, day) - 1 AS INTEGER) AS missing_days
FROM paired WHERE date_diff('day', prev_day, day) > 1
