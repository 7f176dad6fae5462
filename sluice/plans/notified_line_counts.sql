-- Each notification resolved against the stored objects by exact path.
WITH counted AS (
  SELECT path,
         CAST(len(regexp_extract_all(content, '\r\n|\r|\n'))
              + CASE WHEN length(content) > 0 AND NOT regexp_matches(content, '(\r\n|\r|\n)$') THEN 1 ELSE 0 END
              AS BIGINT) AS line_count
  FROM text_objects
)
SELECT e.event_id, e.bucket || '/' || e.name AS path, c.line_count,
       CASE WHEN c.path IS NULL THEN 'missing' ELSE 'ok' END AS status
FROM file_events e LEFT JOIN counted c ON c.path = e.bucket || '/' || e.name
