-- Replay batches of ten over the prepared ticks in written order.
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
), numbered AS (
  SELECT row_number() OVER (ORDER BY timestamp NULLS LAST, seq) AS record_no FROM prepared
), batches AS (
  SELECT CAST((record_no - 1) // 10 AS BIGINT) AS batch_no, count(*) AS record_count FROM numbered GROUP BY 1
)
SELECT batch_no, record_count, batch_no * 10 + 1 AS first_record, batch_no * 10 + record_count AS last_record,
       batch_no * 10 + record_count AS running_total, (SELECT count(*) FROM prepared) AS total_records
FROM batches
