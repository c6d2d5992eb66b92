-- Log size, trace lengths, median duration and positives under both tie rules.
WITH c AS (
  SELECT case_concept_name AS case_id, count(*) AS n,
         epoch_us(max(time_timestamp)) - epoch_us(min(time_timestamp)) AS d
  FROM incident_events WHERE case_concept_name IS NOT NULL GROUP BY case_concept_name
), m AS (SELECT quantile_cont(d, 0.5)::DOUBLE AS median_us FROM c)
SELECT sum(n)::BIGINT AS n_events, count(*) AS n_cases, count(*) FILTER (WHERE n = 1) AS one_event_cases,
       any_value(median_us) AS median_us,
       count(*) FILTER (WHERE d <= median_us) AS positives_le,
       count(*) FILTER (WHERE d < median_us) AS positives_lt,
       max(n) AS max_events
FROM c, m
