-- Side of each labelled image from the md5 of '<image_id>:42'.
WITH packed AS (
  SELECT image_id, list_value(*COLUMNS('^pixel[0-9]+$')) AS features FROM digit_pixels
), tab AS (
  SELECT CAST(p.image_id AS BIGINT) AS image_id FROM packed p JOIN digit_labels l ON p.image_id = l.image_id
  WHERE l.target IS NOT NULL AND list_count(p.features) = len(p.features)
)
SELECT image_id,
       CASE WHEN CAST(('0x' || substr(md5(CAST(image_id AS VARCHAR) || ':42'), 1, 8)) AS BIGINT) / 4294967296.0 < 0.7
            THEN 'train' ELSE 'test' END AS split
FROM tab
