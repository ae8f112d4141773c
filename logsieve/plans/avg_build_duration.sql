-- Mean duration per compiler in seconds and as the clock number HHMMSS.fff.
WITH t AS (
  SELECT compiler, buildduration AS d,
         regexp_full_match(buildduration, '[0-9]+:[0-5][0-9]:[0-5][0-9](\.[0-9]{1,3})?') AS ok
  FROM build_tasks WHERE buildstart BETWEEN TIMESTAMPTZ '2026-02-02 00:00:00+00' AND TIMESTAMPTZ '2026-03-02 00:00:00+00'
), p AS (
  SELECT compiler,
         CASE WHEN ok THEN CAST(split_part(d, ':', 1) AS DOUBLE) END AS h,
         CASE WHEN ok THEN CAST(split_part(d, ':', 2) AS DOUBLE) END AS m,
         CASE WHEN ok THEN CAST(split_part(split_part(d, ':', 3), '.', 1) AS DOUBLE) END AS s,
         CASE WHEN ok THEN CAST(rpad(split_part(split_part(d, ':', 3), '.', 2), 3, '0') AS DOUBLE) END AS ms
  FROM t
)
SELECT min(p.compiler) AS compiler,
       avg(p.h * 3600 + p.m * 60 + p.s + p.ms / 1000) AS avg_seconds,
       avg(p.h * 10000 + p.m * 100 + p.s + p.ms / 1000) AS avg_hhmmss
FROM p
GROUP BY lower(rtrim(p.compiler))
ORDER BY avg_seconds NULLS FIRST, compiler NULLS FIRST
