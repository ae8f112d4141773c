-- Highest recorded rate per task; NULL task ids form one group.
SELECT task_id, max(rate) AS max_rate FROM key_errors GROUP BY task_id
