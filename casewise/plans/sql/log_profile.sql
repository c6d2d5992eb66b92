-- Events, log columns other than the order key, and distinct cases.
SELECT count(*) AS n_events, 14 AS n_columns, count(DISTINCT case_concept_name) AS n_cases FROM incident_events
