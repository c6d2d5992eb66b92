-- Exact median of case durations over cases with a duration.
WITH d AS (
  SELECT epoch_us(max(time_timestamp)) - epoch_us(min(time_timestamp)) AS duration_us
  FROM incident_events WHERE case_concept_name IS NOT NULL GROUP BY case_concept_name
)
SELECT count(duration_us) AS n_cases, quantile_cont(duration_us, 0.5)::DOUBLE AS median_us FROM d
