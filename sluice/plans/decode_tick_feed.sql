-- Records of tick messages: every element of a JSON array of objects, or a
-- bare JSON object; fields typed strictly (wrong JSON type gives null);
-- records without an integer seq dropped.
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
)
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
