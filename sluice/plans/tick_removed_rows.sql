-- Raw rows, complete rows, complete rows with non-positive close or volume, rows kept.
WITH merged AS (
  SELECT regexp_replace(file_name, '\.csv$', '') AS company, timestamp, open, high, low, close, volume
  FROM tick_bars
), flagged AS (
  SELECT (company IS NOT NULL
          AND timestamp IS NOT NULL AND timestamp NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None')
          AND open IS NOT NULL AND NOT isnan(open) AND high IS NOT NULL AND NOT isnan(high)
          AND low IS NOT NULL AND NOT isnan(low) AND close IS NOT NULL AND NOT isnan(close)
          AND volume IS NOT NULL AND NOT isnan(volume)) AS full_row,
         close, volume
  FROM merged
)
SELECT count(*) AS rows_in,
       count(*) FILTER (WHERE full_row) AS rows_complete,
       count(*) FILTER (WHERE full_row AND (close <= 0 OR volume <= 0)) AS rows_removed_nonpositive,
       count(*) FILTER (WHERE full_row) - count(*) FILTER (WHERE full_row AND (close <= 0 OR volume <= 0)) AS rows_out
FROM flagged
