-- Distinct activities per case and in the whole log.
WITH e AS (SELECT * FROM incident_events WHERE case_concept_name IS NOT NULL),
k AS (SELECT count(DISTINCT concept_name) AS k FROM e GROUP BY case_concept_name)
SELECT count(*) AS n_cases, avg(k) AS mean, min(k) AS min, max(k) AS max, stddev_pop(k) AS std,
       (SELECT count(DISTINCT concept_name) FROM e) AS n_activities FROM k
