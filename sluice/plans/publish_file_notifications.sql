-- One message per storage event: bucket/name.
SELECT event_id, event_type, bucket || '/' || name AS message FROM file_events
