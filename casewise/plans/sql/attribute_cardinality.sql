-- Exact distinct non-null values and null rows of each attribute, over events with a case id.
WITH e AS (SELECT * FROM incident_events WHERE case_concept_name IS NOT NULL),
u AS (
  SELECT 'case_id' AS attribute, case_concept_name AS value FROM e
  UNION ALL SELECT 'activity', concept_name FROM e
  UNION ALL SELECT 'lifecycle_transition', lifecycle_transition FROM e
  UNION ALL SELECT 'org_resource', org_resource FROM e
  UNION ALL SELECT 'org_group', org_group FROM e
  UNION ALL SELECT 'product', product FROM e
  UNION ALL SELECT 'organization_involved', organization_involved FROM e
  UNION ALL SELECT 'organization_country', organization_country FROM e
  UNION ALL SELECT 'resource_country', resource_country FROM e
  UNION ALL SELECT 'cost_total', CASE WHEN isnan(cost_total) THEN 'NaN' ELSE cost_total::VARCHAR END FROM e
  UNION ALL SELECT 'queue_depth', queue_depth::VARCHAR FROM e
  UNION ALL SELECT 'customer_vip', customer_vip::VARCHAR FROM e
)
SELECT attribute, count(DISTINCT value) AS n_distinct, count(*) FILTER (WHERE value IS NULL) AS n_null
FROM u GROUP BY attribute
