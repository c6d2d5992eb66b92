-- The log sorted by case id as binary text, then time, then order key, nulls last.
SELECT case_concept_name AS case_id, concept_name AS activity, time_timestamp AS ts,
       event_id AS event_seq, org_resource
FROM incident_events
ORDER BY case_concept_name ASC NULLS LAST, time_timestamp ASC NULLS LAST, event_id ASC NULLS LAST
