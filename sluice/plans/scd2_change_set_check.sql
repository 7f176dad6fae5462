-- Names repeated within a change set, and each set's changes without a name.
SELECT batch_date, name, count(*) AS changes, max(change_seq) AS kept_change_seq
FROM person_updates WHERE name IS NOT NULL
GROUP BY batch_date, name HAVING count(*) > 1
UNION ALL
SELECT batch_date, NULL AS name, count(*) AS changes, NULL AS kept_change_seq
FROM person_updates WHERE name IS NULL
GROUP BY batch_date
