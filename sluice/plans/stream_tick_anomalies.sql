-- The stream's final output: decoded tick records with a company and a
-- time, each (company, seq) once, flagged per company in (timestamp, seq)
-- order with the batch rule (mean of non-null volumes of the ten records before).
WITH messages AS (
  SELECT value, created_at,
         CASE json_type(value) WHEN 'ARRAY' THEN json_extract(value, '$[*]')
                               WHEN 'OBJECT' THEN [value::JSON] END AS records
  FROM tick_feed
  WHERE json_valid(value)
), usable AS (
  SELECT * FROM messages
  WHERE records IS NOT NULL AND len(list_filter(records, lambda r: json_type(r) <> 'OBJECT')) = 0
), flat AS (
  SELECT unnest(records) AS r, created_at FROM usable
), records AS (
  SELECT CASE WHEN json_type(r, '$.seq') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(r ->> '$.seq' AS BIGINT) END AS seq,
       CASE WHEN json_type(r, '$.company') = 'VARCHAR' THEN r ->> '$.company' END AS company,
       CASE WHEN json_type(r, '$.timestamp') = 'VARCHAR'
             AND regexp_full_match(r ->> '$.timestamp', '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
            THEN try_strptime(r ->> '$.timestamp', '%Y-%m-%d %H:%M:%S') END AS timestamp,
       CASE WHEN json_type(r, '$.close') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(r ->> '$.close' AS DOUBLE) END AS close,
       CASE WHEN json_type(r, '$.volume') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(r ->> '$.volume' AS DOUBLE) END AS volume,
       created_at AS msg_created_at
FROM flat
WHERE json_type(r, '$.seq') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(r ->> '$.seq' AS BIGINT) IS NOT NULL
), once AS (
  SELECT * FROM records WHERE company IS NOT NULL AND timestamp IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY company, seq ORDER BY timestamp) = 1
), lagged AS (
  SELECT seq, company, timestamp, close, volume,
         lag(close) OVER (PARTITION BY company ORDER BY timestamp, seq) AS prev_close,
         avg(volume) OVER (PARTITION BY company ORDER BY timestamp, seq
                           ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS rolling_avg_volume
  FROM once
), scored AS (
  SELECT *, CASE WHEN prev_close = 0 THEN NULL ELSE (close - prev_close) / prev_close * 100 END AS price_change_percent
  FROM lagged
)
SELECT seq, company, timestamp, close, volume, prev_close, rolling_avg_volume, price_change_percent,
       (price_change_percent > 0.5) OR (volume > 1.02 * rolling_avg_volume) AS anomaly_flag
FROM scored
WHERE (price_change_percent > 0.5) OR (volume > 1.02 * rolling_avg_volume)
