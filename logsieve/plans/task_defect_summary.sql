-- Per task id: recorded errors, distinct messages, top rate, and whether a task row exists.
WITH known AS (SELECT DISTINCT task_id FROM build_tasks WHERE task_id IS NOT NULL)
SELECT e.task_id, count(*) AS errors, count(DISTINCT e.message) AS messages, max(e.rate) AS max_rate,
       bool_or(k.task_id IS NOT NULL) AS known
FROM key_errors AS e LEFT JOIN known AS k ON e.task_id = k.task_id
WHERE e.task_id IS NOT NULL
GROUP BY e.task_id
