-- Latest non-NULL trend per measurement in the range, with its label and severity.
WITH ranked AS (
  SELECT measurement, trend,
         row_number() OVER (PARTITION BY measurement ORDER BY time DESC, trend DESC) AS rn
  FROM metric_points
  WHERE time BETWEEN TIMESTAMPTZ '2026-02-02 00:00:00+00' AND TIMESTAMPTZ '2026-03-02 00:00:00+00' AND trend IS NOT NULL
)
SELECT measurement, trend,
       CASE trend WHEN 0 THEN 'OK' WHEN 2 THEN 'Litter Far' WHEN 3 THEN 'Far' ELSE CAST(trend AS VARCHAR) END AS status,
       CASE WHEN trend < 1 THEN 'green' WHEN trend < 3 THEN 'orange' ELSE 'red' END AS severity
FROM ranked WHERE rn = 1
