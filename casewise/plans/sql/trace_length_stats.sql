-- Events per case: count, mean, min, max and population standard deviation.
WITH t AS (SELECT count(*) AS n FROM incident_events WHERE case_concept_name IS NOT NULL GROUP BY case_concept_name)
SELECT count(*) AS n_cases, sum(n)::BIGINT AS n_events, sum(n) / count(*) AS mean,
       min(n) AS min, max(n) AS max, stddev_pop(n) AS std FROM t
