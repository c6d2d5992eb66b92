-- Every event with its case's duration outcome; null when the case id is null.
WITH d AS (
  SELECT case_concept_name AS case_id,
         epoch_us(max(time_timestamp)) - epoch_us(min(time_timestamp)) AS duration_us
  FROM incident_events WHERE case_concept_name IS NOT NULL GROUP BY case_concept_name
), m AS (SELECT quantile_cont(duration_us, 0.5) AS median_us FROM d),
l AS (SELECT case_id, CASE WHEN duration_us <= median_us THEN 1 ELSE 0 END AS outcome FROM d, m)
SELECT e.case_concept_name AS case_id, e.event_id AS event_seq, e.concept_name AS activity,
       e.time_timestamp AS ts, l.outcome
FROM incident_events e LEFT JOIN l ON e.case_concept_name = l.case_id
