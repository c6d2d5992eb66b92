-- Distinct values of each attribute with their row counts, null included.
WITH u AS (
  SELECT 'activity' AS attribute, concept_name AS value FROM incident_events
  UNION ALL SELECT 'lifecycle_transition', lifecycle_transition FROM incident_events
  UNION ALL SELECT 'org_resource', org_resource FROM incident_events
  UNION ALL SELECT 'org_group', org_group FROM incident_events
  UNION ALL SELECT 'product', product FROM incident_events
  UNION ALL SELECT 'organization_involved', organization_involved FROM incident_events
  UNION ALL SELECT 'organization_country', organization_country FROM incident_events
  UNION ALL SELECT 'resource_country', resource_country FROM incident_events
  UNION ALL SELECT 'cost_total', CASE WHEN isnan(cost_total) THEN 'NaN' ELSE cost_total::VARCHAR END FROM incident_events
  UNION ALL SELECT 'queue_depth', queue_depth::VARCHAR FROM incident_events
  UNION ALL SELECT 'customer_vip', customer_vip::VARCHAR FROM incident_events
)
SELECT attribute, value, count(*) AS n_rows FROM u GROUP BY attribute, value
