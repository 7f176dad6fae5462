-- Streamed replay of the prepared ticks flags exactly the batch anomalies.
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
), lagged AS (
  SELECT seq, company, timestamp, close, volume,
         lag(close) OVER (PARTITION BY company ORDER BY timestamp, seq) AS prev_close,
         avg(volume) OVER (PARTITION BY company ORDER BY timestamp, seq
                           ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS rolling_avg_volume
  FROM prepared WHERE timestamp IS NOT NULL
), scored AS (
  SELECT *, CASE WHEN prev_close = 0 THEN NULL ELSE (close - prev_close) / prev_close * 100 END AS price_change_percent
  FROM lagged
), features AS (
  SELECT seq, company, timestamp, close, volume, prev_close, rolling_avg_volume, price_change_percent,
         (price_change_percent > 0.5) OR (volume > 1.02 * rolling_avg_volume) AS anomaly_flag
  FROM scored
)
SELECT * FROM features WHERE anomaly_flag
