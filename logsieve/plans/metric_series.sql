-- Stored averages of queue_depth in the range, exact repeats once, in time order.
SELECT source, time, average
FROM (SELECT DISTINCT measurement, source, time, trend, average
      FROM metric_points
      WHERE measurement = 'queue_depth' AND time BETWEEN TIMESTAMPTZ '2026-02-02 00:00:00+00' AND TIMESTAMPTZ '2026-03-02 00:00:00+00' AND average IS NOT NULL) AS m
ORDER BY time, source NULLS FIRST
