-- The dimension on 2024-06-25, from the history of all change sets applied in turn.
WITH history AS (
WITH dim AS (
  SELECT CAST(idx AS BIGINT) AS idx, name, dob,
         CASE WHEN regexp_full_match(start_date, '\d{2}-\d{2}-\d{4}') THEN CAST(try_strptime(start_date, '%d-%m-%Y') AS DATE) END AS start_date,
         CASE WHEN regexp_full_match(end_date, '\d{2}-\d{2}-\d{4}') THEN CAST(try_strptime(end_date, '%d-%m-%Y') AS DATE) END AS end_date
  FROM person_dim
), kept AS (
  SELECT batch_date, name, dob FROM (
    SELECT batch_date, name, dob,
           row_number() OVER (PARTITION BY batch_date, name ORDER BY change_seq DESC) AS rn
    FROM person_updates WHERE name IS NOT NULL) WHERE rn = 1
), firsts AS (
  SELECT name, min(batch_date) AS first_date FROM kept GROUP BY name
), top AS (SELECT coalesce(max(idx), 0) AS m FROM dim)
SELECT d.idx, d.name, d.dob, d.start_date,
       CASE WHEN f.first_date IS NOT NULL AND d.end_date > f.first_date THEN f.first_date ELSE d.end_date END AS end_date
FROM dim d LEFT JOIN firsts f ON d.name = f.name
UNION ALL
SELECT m + row_number() OVER (ORDER BY batch_date, name), name, dob, batch_date,
       coalesce(lead(batch_date) OVER (PARTITION BY name ORDER BY batch_date), DATE '9999-12-31')
FROM kept, top
)
SELECT * FROM history
WHERE start_date <= DATE '2024-06-25' AND DATE '2024-06-25' < end_date
