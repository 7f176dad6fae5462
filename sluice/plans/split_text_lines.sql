-- One row per line of each object, numbered from 1, without the line end.
WITH parts AS (
  SELECT path, content, regexp_split_to_array(content, '\r\n|\r|\n') AS arr FROM text_objects
), trimmed AS (
  SELECT path,
         CASE WHEN content = '' THEN []::VARCHAR[]
              WHEN regexp_matches(content, '(\r\n|\r|\n)$') THEN arr[1:len(arr) - 1]
              ELSE arr END AS arr
  FROM parts
)
SELECT path, CAST(generate_subscripts(arr, 1) AS BIGINT) AS line_no, unnest(arr) AS line
FROM trimmed
