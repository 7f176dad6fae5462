-- Rows with a name and both dd-MM-yyyy dates valid, dates typed.
WITH dim AS (
  SELECT CAST(idx AS BIGINT) AS idx, name, dob,
         CASE WHEN regexp_full_match(start_date, '\d{2}-\d{2}-\d{4}') THEN CAST(try_strptime(start_date, '%d-%m-%Y') AS DATE) END AS start_date,
         CASE WHEN regexp_full_match(end_date, '\d{2}-\d{2}-\d{4}') THEN CAST(try_strptime(end_date, '%d-%m-%Y') AS DATE) END AS end_date
  FROM person_dim
)
SELECT idx, name, dob, start_date, end_date FROM dim
WHERE name IS NOT NULL AND start_date IS NOT NULL AND end_date IS NOT NULL
