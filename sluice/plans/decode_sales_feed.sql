-- Sales messages that are JSON objects, typed field by field: a field of the
-- wrong JSON type, or an integer out of 32-bit range, is null.
WITH objects AS (
  SELECT value, created_at FROM sales_feed WHERE json_valid(value) AND json_type(value) = 'OBJECT'
)
SELECT CASE WHEN json_type(value, '$.timestamp') = 'VARCHAR'
             AND regexp_full_match(value ->> '$.timestamp', '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
            THEN try_strptime(value ->> '$.timestamp', '%Y-%m-%d %H:%M:%S') END AS event_time,
       CASE WHEN json_type(value, '$.user_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(value ->> '$.user_id' AS INTEGER) END AS user_id,
       CASE WHEN json_type(value, '$.product_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(value ->> '$.product_id' AS INTEGER) END AS product_id,
       CASE WHEN json_type(value, '$.quantity') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(value ->> '$.quantity' AS INTEGER) END AS quantity,
       CASE WHEN json_type(value, '$.price') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(value ->> '$.price' AS DOUBLE) END AS price,
       created_at
FROM objects
