-- Replay batches of ten over purchases in parsed time order (unparseable
-- last, ties by line number).
WITH numbered AS (
  SELECT row_number() OVER (
           ORDER BY CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                         THEN try_strptime(timestamp, '%Y-%m-%d %H:%M:%S') END NULLS LAST, line_no) AS record_no
  FROM purchase_log
), batches AS (
  SELECT CAST((record_no - 1) // 10 AS BIGINT) AS batch_no, count(*) AS record_count FROM numbered GROUP BY 1
)
SELECT batch_no, record_count, batch_no * 10 + 1 AS first_record, batch_no * 10 + record_count AS last_record,
       batch_no * 10 + record_count AS running_total, (SELECT count(*) FROM purchase_log) AS total_records
FROM batches
