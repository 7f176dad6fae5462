-- Missing values per profiled column of the raw ticks.
WITH merged AS (
  SELECT regexp_replace(file_name, '\.csv$', '') AS company, timestamp, open, high, low, close, volume
  FROM tick_bars
), counts AS (
  SELECT count(*) AS total_rows,
         count(*) FILTER (WHERE company IS NULL) AS company,
         count(*) FILTER (WHERE timestamp IS NULL OR timestamp IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None')) AS timestamp,
         count(*) FILTER (WHERE open IS NULL OR isnan(open)) AS open,
         count(*) FILTER (WHERE high IS NULL OR isnan(high)) AS high,
         count(*) FILTER (WHERE low IS NULL OR isnan(low)) AS low,
         count(*) FILTER (WHERE close IS NULL OR isnan(close)) AS close,
         count(*) FILTER (WHERE volume IS NULL OR isnan(volume)) AS volume
  FROM merged
), long AS (
  SELECT 'company' AS column_name, company AS missing_count, total_rows FROM counts
  UNION ALL SELECT 'timestamp', timestamp, total_rows FROM counts
  UNION ALL SELECT 'open', open, total_rows FROM counts
  UNION ALL SELECT 'high', high, total_rows FROM counts
  UNION ALL SELECT 'low', low, total_rows FROM counts
  UNION ALL SELECT 'close', close, total_rows FROM counts
  UNION ALL SELECT 'volume', volume, total_rows FROM counts
)
SELECT column_name, missing_count, 100.0 * missing_count / total_rows AS missing_percent
FROM long WHERE missing_count > 0
ORDER BY missing_count DESC, column_name
