-- Class index per target: most rows first, ties by the target's text.
WITH packed AS (
  SELECT image_id, list_value(*COLUMNS('^pixel[0-9]+$')) AS features FROM digit_pixels
), tab AS (
  SELECT l.target FROM packed p JOIN digit_labels l ON p.image_id = l.image_id
  WHERE l.target IS NOT NULL AND list_count(p.features) = len(p.features)
), counts AS (
  SELECT target, count(*) AS count FROM tab GROUP BY target
)
SELECT target, CAST(row_number() OVER (ORDER BY count DESC, CAST(target AS VARCHAR)) - 1 AS DOUBLE) AS label_index, count
FROM counts
