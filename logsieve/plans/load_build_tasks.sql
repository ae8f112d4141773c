-- The tasks table with the duration text as milliseconds; every row kept.
SELECT task_id, testcase, platform, compiler, target, category, issue, buildresult, buildstart,
       CASE WHEN regexp_full_match(buildduration, '[0-9]+:[0-5][0-9]:[0-5][0-9](\.[0-9]{1,3})?') THEN
         TRY_CAST(CAST(split_part(buildduration, ':', 1) AS HUGEINT) * 3600000
                  + CAST(split_part(buildduration, ':', 2) AS INTEGER) * 60000
                  + CAST(split_part(split_part(buildduration, ':', 3), '.', 1) AS INTEGER) * 1000
                  + CAST(rpad(split_part(split_part(buildduration, ':', 3), '.', 2), 3, '0') AS INTEGER)
                  AS BIGINT)
       END AS buildduration_ms
FROM build_tasks
