-- Job id, task id, task hash and log type from each distinct log path.
WITH f AS (SELECT DISTINCT log_file FROM log_lines),
m AS (
  SELECT log_file,
         regexp_matches(log_file, '/data/ci/logs/([1-9][0-9]*)/([1-9][0-9]*)/([1-9][0-9]*)/(.*)\.log') AS hit
  FROM f
)
SELECT log_file,
       CASE WHEN hit THEN TRY_CAST(regexp_extract(log_file, '/data/ci/logs/([1-9][0-9]*)/([1-9][0-9]*)/([1-9][0-9]*)/(.*)\.log', 1) AS BIGINT) END AS job_id,
       CASE WHEN hit THEN TRY_CAST(regexp_extract(log_file, '/data/ci/logs/([1-9][0-9]*)/([1-9][0-9]*)/([1-9][0-9]*)/(.*)\.log', 2) AS BIGINT) END AS task_id,
       CASE WHEN hit THEN TRY_CAST(regexp_extract(log_file, '/data/ci/logs/([1-9][0-9]*)/([1-9][0-9]*)/([1-9][0-9]*)/(.*)\.log', 3) AS BIGINT) END AS task_hash,
       CASE WHEN hit THEN regexp_extract(log_file, '/data/ci/logs/([1-9][0-9]*)/([1-9][0-9]*)/([1-9][0-9]*)/(.*)\.log', 4) END AS log_type
FROM m
