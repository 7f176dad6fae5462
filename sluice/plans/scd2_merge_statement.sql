-- Type-2 merge of the change view into the dimension view as of :as_of.
-- The views are named by the parameters :dimension, :changes and :change_order.
-- Validity dates are loaded from dd-MM-yyyy text; unparseable ones are null
-- and never change. Null-name changes are ignored and the highest change_seq
-- wins per name. change_order numbers the changed names by code point.
WITH typed AS (
  SELECT CAST(idx AS BIGINT) AS idx, name, dob,
         try_to_date(start_date, 'dd-MM-yyyy') AS start_date,
         try_to_date(end_date, 'dd-MM-yyyy') AS end_date
  FROM IDENTIFIER(:dimension)
), kept AS (
  SELECT name, max_by(dob, change_seq) AS dob
  FROM IDENTIFIER(:changes)
  WHERE name IS NOT NULL
  GROUP BY name
), top AS (
  SELECT coalesce(max(idx), 0) AS top_idx FROM typed
)
SELECT t.idx, t.name, t.dob, t.start_date,
       CASE WHEN k.name IS NOT NULL AND t.end_date > :as_of THEN :as_of ELSE t.end_date END AS end_date
FROM typed t
LEFT JOIN kept k ON t.name = k.name
UNION ALL
SELECT /*+ BROADCAST(top) */ top.top_idx + o.key_no AS idx, k.name, k.dob,
       :as_of AS start_date, :open_end AS end_date
FROM kept k
JOIN IDENTIFIER(:change_order) o ON k.name = o.name
CROSS JOIN top
