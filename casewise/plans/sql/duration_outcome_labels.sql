-- Cases with duration, the exact median and outcome 1 when the duration is at most the median.
WITH d AS (
  SELECT case_concept_name AS case_id, min(time_timestamp) AS case_start, max(time_timestamp) AS case_end,
         epoch_us(max(time_timestamp)) - epoch_us(min(time_timestamp)) AS duration_us
  FROM incident_events WHERE case_concept_name IS NOT NULL GROUP BY case_concept_name
), m AS (SELECT quantile_cont(duration_us, 0.5)::DOUBLE AS median_us FROM d)
SELECT case_id, case_start, case_end, duration_us, median_us,
       CASE WHEN duration_us <= median_us THEN 1 ELSE 0 END AS outcome
FROM d, m
