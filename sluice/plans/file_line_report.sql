-- Lines per object: LF, CR or CRLF ends, plus an unterminated last line.
WITH counted AS (
  SELECT path,
         CAST(len(regexp_extract_all(content, '\r\n|\r|\n'))
              + CASE WHEN length(content) > 0 AND NOT regexp_matches(content, '(\r\n|\r|\n)$') THEN 1 ELSE 0 END
              AS BIGINT) AS line_count
  FROM text_objects
)
SELECT path, line_count, format('The file has {} lines.', line_count) AS message FROM counted
