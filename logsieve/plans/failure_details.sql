-- Non-passing builds in the range joined to every key error of their task.
SELECT t.testcase, t.platform, t.compiler, t.target, t.buildresult, e.message AS error
FROM build_tasks AS t JOIN key_errors AS e ON t.task_id = e.task_id
WHERE t.buildstart BETWEEN TIMESTAMPTZ '2026-02-02 00:00:00+00' AND TIMESTAMPTZ '2026-03-02 00:00:00+00'
  AND t.buildresult IS NOT NULL AND lower(rtrim(t.buildresult)) <> 'pass'
