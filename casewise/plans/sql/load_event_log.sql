-- The flat log with renamed keys and the analysis' drop list applied.
SELECT case_concept_name AS case_id, concept_name AS activity, time_timestamp AS ts, event_id AS event_seq,
       lifecycle_transition, org_resource, org_group, product, organization_involved,
       organization_country, resource_country, cost_total, queue_depth, customer_vip, ingested_at
FROM incident_events
