-- Failed and warned builds per test category (task ids counted); NULL when a side has no row.
SELECT min(t.category) AS category,
       CASE WHEN bool_or(t.r = 'fail') THEN count(CASE WHEN t.r = 'fail' AND t.task_id IS NOT NULL THEN 1 END) END AS fail,
       CASE WHEN bool_or(t.r = 'warning') THEN count(CASE WHEN t.r = 'warning' AND t.task_id IS NOT NULL THEN 1 END) END AS warning
FROM (SELECT *, lower(rtrim(buildresult)) AS r FROM build_tasks WHERE buildstart BETWEEN TIMESTAMPTZ '2026-02-02 00:00:00+00' AND TIMESTAMPTZ '2026-03-02 00:00:00+00') AS t
WHERE t.r IN ('fail', 'warning')
GROUP BY lower(rtrim(t.category))
ORDER BY fail DESC NULLS LAST, category NULLS FIRST
