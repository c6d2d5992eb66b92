-- One label per case: the outcome carried by its events.
WITH d AS (
  SELECT case_concept_name AS case_id,
         epoch_us(max(time_timestamp)) - epoch_us(min(time_timestamp)) AS duration_us
  FROM incident_events WHERE case_concept_name IS NOT NULL GROUP BY case_concept_name
), m AS (SELECT quantile_cont(duration_us, 0.5) AS median_us FROM d)
SELECT case_id, CASE WHEN duration_us <= median_us THEN 1 ELSE 0 END AS outcome FROM d, m
