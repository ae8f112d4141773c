-- Builds per five minutes and compiler group, every series zero-filled over the range.
WITH t AS (
  SELECT *, lower(rtrim(compiler)) AS k FROM build_tasks WHERE buildstart BETWEEN TIMESTAMPTZ '2026-02-02 00:00:00+00' AND TIMESTAMPTZ '2026-03-02 00:00:00+00'
), series AS (
  SELECT k, min(compiler) AS metric FROM t GROUP BY k
), buckets AS (
  SELECT unnest(generate_series(TIMESTAMPTZ '2026-02-02 00:00:00+00', TIMESTAMPTZ '2026-03-02 00:00:00+00',
                                INTERVAL 5 MINUTE)) AS time
), counts AS (
  SELECT k, to_timestamp(floor(epoch(buildstart) / 300) * 300) AS time, count(*) AS v
  FROM t WHERE task_id IS NOT NULL GROUP BY 1, 2
)
SELECT b.time, s.metric, coalesce(c.v, 0) AS value
FROM series AS s CROSS JOIN buckets AS b
LEFT JOIN counts AS c ON c.k IS NOT DISTINCT FROM s.k AND c.time = b.time
ORDER BY b.time, s.metric NULLS FIRST
