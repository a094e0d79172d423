, listed AS (
    SELECT DISTINCT entity_id, unnest(resource_pool) AS resource FROM entity_profiles
), used AS (
    SELECT entity_id, resource_accessed AS resource, count(*) FILTER (auth_result = 'success') AS successes,
           count(*) FILTER (auth_result = 'failure') AS failures, max(timestamp) FILTER (auth_result = 'success') AS last_success
    FROM clean WHERE resource_accessed IS NOT NULL GROUP BY ALL
)
SELECT entity_id, resource, l.entity_id IS NOT NULL AS listed, c.sensitive, coalesce(successes, 0) AS n_success,
       coalesce(failures, 0) AS n_failure, last_success
FROM (SELECT * FROM listed WHERE resource IS NOT NULL) l FULL JOIN used USING (entity_id, resource)
LEFT JOIN resource_catalog c USING (resource)
