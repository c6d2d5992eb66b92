-- Case durations in seconds over cases with a duration.
WITH d AS (
  SELECT (epoch_us(max(time_timestamp)) - epoch_us(min(time_timestamp))) / 1e6 AS s
  FROM incident_events WHERE case_concept_name IS NOT NULL GROUP BY case_concept_name
)
SELECT count(s) AS n_cases, avg(s) AS mean_s, min(s) AS min_s, max(s) AS max_s FROM d WHERE s IS NOT NULL
