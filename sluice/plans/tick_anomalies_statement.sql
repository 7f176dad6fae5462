-- Tick anomalies over the view named by :ticks: prepared ticks that have a
-- time, with row_no = 1..N in (company, timestamp, seq) order, so each
-- company's rows carry consecutive numbers.
-- Numbers are cut into blocks of {block_rows}; the last {history} rows of a
-- block also join the next block, and the windows run per block and company,
-- so no window partition exceeds {block_rows} + {history} rows however many
-- rows one company has.
WITH spread AS (
  SELECT seq, company, timestamp, close, volume, row_no,
         ((row_no - 1) div {block_rows}) AS home, blk
  FROM IDENTIFIER(:ticks)
  LATERAL VIEW explode(
    CASE WHEN pmod(row_no - 1, {block_rows}) >= {block_rows} - {history}
         THEN array(((row_no - 1) div {block_rows}), ((row_no - 1) div {block_rows}) + 1)
         ELSE array(((row_no - 1) div {block_rows})) END) blocks AS blk
), featured AS (
  SELECT seq, company, timestamp, close, volume, home, blk,
         lag(close) OVER (PARTITION BY blk, company ORDER BY row_no) AS prev_close,
         avg(volume) OVER (PARTITION BY blk, company ORDER BY row_no
                           ROWS BETWEEN {history} PRECEDING AND 1 PRECEDING) AS rolling_avg_volume
  FROM spread
), scored AS (
  SELECT seq, company, timestamp, close, volume, prev_close, rolling_avg_volume,
         try_divide(close - prev_close, prev_close) * 100 AS price_change_percent
  FROM featured
  WHERE blk = home
)
SELECT seq, company, timestamp, close, volume, prev_close, rolling_avg_volume, price_change_percent,
       (price_change_percent > :min_rise_pct) OR (volume > :volume_factor * rolling_avg_volume) AS anomaly_flag
FROM scored
WHERE (price_change_percent > :min_rise_pct) OR (volume > :volume_factor * rolling_avg_volume)
