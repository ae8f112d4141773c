-- Builds started and not passed per minute of the range, empty minutes as zero.
WITH g AS (
  SELECT unnest(generate_series(TIMESTAMPTZ '2026-02-02 00:00:00+00', TIMESTAMPTZ '2026-03-02 00:00:00+00',
                                INTERVAL 1 MINUTE)) AS time
), c AS (
  SELECT date_trunc('minute', buildstart) AS time, count(*) AS b,
         count(CASE WHEN buildresult IS NOT NULL AND lower(rtrim(buildresult)) <> 'pass' THEN 1 END) AS d
  FROM build_tasks
  WHERE task_id IS NOT NULL AND buildstart BETWEEN TIMESTAMPTZ '2026-02-02 00:00:00+00' AND TIMESTAMPTZ '2026-03-02 00:00:00+00'
  GROUP BY 1
)
SELECT g.time, coalesce(c.b, 0) AS building_tasks, coalesce(c.d, 0) AS defects
FROM g LEFT JOIN c ON g.time = c.time
ORDER BY g.time
