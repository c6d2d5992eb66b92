-- Cases per duration outcome, largest first.
WITH d AS (
  SELECT case_concept_name AS case_id,
         epoch_us(max(time_timestamp)) - epoch_us(min(time_timestamp)) AS duration_us
  FROM incident_events WHERE case_concept_name IS NOT NULL GROUP BY case_concept_name
), m AS (SELECT quantile_cont(duration_us, 0.5) AS median_us FROM d),
l AS (SELECT CASE WHEN duration_us <= median_us THEN 1 ELSE 0 END AS outcome FROM d, m)
SELECT outcome, count(*) AS n_cases FROM l GROUP BY outcome ORDER BY n_cases DESC, outcome
