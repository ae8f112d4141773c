-- Builds, non-passing builds and key errors per platform and compiler group.
WITH t AS (
  SELECT * FROM build_tasks WHERE task_id IS NOT NULL AND buildstart BETWEEN TIMESTAMPTZ '2026-02-02 00:00:00+00' AND TIMESTAMPTZ '2026-03-02 00:00:00+00'
), k AS (
  SELECT task_id, count(*) AS c FROM key_errors WHERE task_id IS NOT NULL GROUP BY task_id
)
SELECT min(t.platform) AS platform, min(t.compiler) AS compiler, count(*) AS builds,
       count(CASE WHEN t.buildresult IS NOT NULL AND lower(rtrim(t.buildresult)) <> 'pass' THEN 1 END) AS failing,
       coalesce(sum(k.c), 0) AS key_errors
FROM t LEFT JOIN k ON t.task_id = k.task_id
GROUP BY lower(rtrim(t.platform)), lower(rtrim(t.compiler))
