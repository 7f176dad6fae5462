-- Type-2 merge of all changes as of 2024-06-30; new keys in arrival order, open end 2099-12-10.
WITH dim AS (
  SELECT CAST(idx AS BIGINT) AS idx, name, dob,
         CASE WHEN regexp_full_match(start_date, '\d{2}-\d{2}-\d{4}') THEN CAST(try_strptime(start_date, '%d-%m-%Y') AS DATE) END AS start_date,
         CASE WHEN regexp_full_match(end_date, '\d{2}-\d{2}-\d{4}') THEN CAST(try_strptime(end_date, '%d-%m-%Y') AS DATE) END AS end_date
  FROM person_dim
), kept AS (
  SELECT name, dob, change_seq FROM (
    SELECT name, dob, change_seq, row_number() OVER (PARTITION BY name ORDER BY change_seq DESC) AS rn
    FROM person_updates WHERE name IS NOT NULL) WHERE rn = 1
), top AS (SELECT coalesce(max(idx), 0) AS m FROM dim)
SELECT d.idx, d.name, d.dob, d.start_date,
       CASE WHEN k.name IS NOT NULL AND d.end_date > DATE '2024-06-30' THEN DATE '2024-06-30' ELSE d.end_date END AS end_date
FROM dim d LEFT JOIN kept k ON d.name = k.name
UNION ALL
SELECT m + row_number() OVER (ORDER BY change_seq), name, dob, DATE '2024-06-30', DATE '2099-12-10'
FROM kept, top
