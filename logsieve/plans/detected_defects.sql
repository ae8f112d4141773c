-- Recorded key errors per short description in the range of task_hash / 1000.
SELECT min(e.short_description) AS defect, count(e.message) AS n
FROM key_errors AS e
WHERE e.task_id IS NOT NULL AND e.task_hash / 1000.0 BETWEEN 1769990400 AND 1772409600
GROUP BY lower(rtrim(e.short_description))
ORDER BY n DESC, defect NULLS FIRST
