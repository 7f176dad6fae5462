-- Paths whose stored object and notifications disagree.
WITH timed AS (
  SELECT bucket || '/' || name AS path, event_type, updated,
         max(updated) OVER (PARTITION BY bucket, name) AS last_event
  FROM file_events
), announced AS (
  SELECT path, last_event, bool_or(updated = last_event AND event_type = 'object.delete') AS deleted
  FROM timed GROUP BY ALL
), compared AS (
  SELECT coalesce(a.path, o.path) AS path, last_event,
         CASE WHEN o.path IS NOT NULL AND (last_event IS NULL OR last_event < o.updated) THEN 'unannounced'
              WHEN o.path IS NOT NULL AND deleted THEN 'undeleted'
              WHEN o.path IS NULL AND NOT deleted THEN 'missing' END AS status
  FROM announced a FULL JOIN text_objects o ON a.path = o.path
)
SELECT path, status, last_event FROM compared WHERE status IS NOT NULL
