-- Names with more than one open version (end on or after 2099-12-10).
WITH dim AS (
  SELECT CAST(idx AS BIGINT) AS idx, name, dob,
         CASE WHEN regexp_full_match(start_date, '\d{2}-\d{2}-\d{4}') THEN CAST(try_strptime(start_date, '%d-%m-%Y') AS DATE) END AS start_date,
         CASE WHEN regexp_full_match(end_date, '\d{2}-\d{2}-\d{4}') THEN CAST(try_strptime(end_date, '%d-%m-%Y') AS DATE) END AS end_date
  FROM person_dim
)
SELECT name, count(*) AS open_versions, list_sort(list(idx)) AS idx_list
FROM dim WHERE name IS NOT NULL AND end_date >= DATE '2099-12-10'
GROUP BY name HAVING count(*) > 1
