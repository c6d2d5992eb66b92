-- First and last event time per case and the microseconds between them.
SELECT case_concept_name AS case_id,
       min(time_timestamp) AS case_start,
       max(time_timestamp) AS case_end,
       epoch_us(max(time_timestamp)) - epoch_us(min(time_timestamp)) AS duration_us
FROM incident_events
WHERE case_concept_name IS NOT NULL
GROUP BY case_concept_name
