-- Reports for every object whose name does not start with 'results_',
-- counting Unicode-aware line ends.
WITH named AS (
  SELECT path, content, split_part(path, '/', 1) AS bucket, substr(path, instr(path, '/') + 1) AS name
  FROM text_objects
), counted AS (
  SELECT path, bucket, name,
         CAST(len(regexp_extract_all(content, '\r\n|[\n\r\x0B\f\x1C-\x1E\x{85}\x{2028}\x{2029}]'))
              + CASE WHEN length(content) > 0
                      AND NOT regexp_matches(content, '(\r\n|[\n\r\x0B\f\x1C-\x1E\x{85}\x{2028}\x{2029}])$')
                     THEN 1 ELSE 0 END AS BIGINT) AS line_count
  FROM named
  WHERE NOT starts_with(name, 'results_')
)
SELECT path, line_count, bucket || '/results_' || name AS result_path,
       format('File {} contains {} lines', name, line_count) AS message
FROM counted
