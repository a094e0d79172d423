, winner AS (
    SELECT * FROM profile_updates
    QUALIFY row_number() OVER (PARTITION BY entity_id ORDER BY updated_at DESC, update_id DESC) = 1
), merged AS (
    SELECT * EXCLUDE (update_id) FROM winner
    UNION ALL BY NAME
    SELECT *, NULL AS updated_at FROM entity_profiles WHERE entity_id NOT IN (SELECT entity_id FROM winner)
), activity AS (
    SELECT entity_id, min(timestamp) AS first_seen, count(*) AS session_count FROM clean GROUP BY entity_id
)
SELECT m.* EXCLUDE (updated_at), first_seen, coalesce(session_count, 0) AS session_count, m.updated_at
FROM merged m LEFT JOIN activity USING (entity_id)
