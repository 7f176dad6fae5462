-- Images paired with labels on image_id; null targets and images with a null
-- pixel left out; pixels as a list in order.
WITH packed AS (
  SELECT image_id, list_value(*COLUMNS('^pixel[0-9]+$')) AS features FROM digit_pixels
)
SELECT CAST(p.image_id AS BIGINT) AS image_id, CAST(l.target AS INTEGER) AS target, p.features
FROM packed p JOIN digit_labels l ON p.image_id = l.image_id
WHERE l.target IS NOT NULL AND list_count(p.features) = len(p.features)
