-- Event rows per case.
SELECT case_concept_name AS case_id, count(*) AS n_events
FROM incident_events WHERE case_concept_name IS NOT NULL GROUP BY case_concept_name
