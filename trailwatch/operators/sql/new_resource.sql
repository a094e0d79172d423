SELECT a.session_id,
       CASE WHEN EXISTS (
         SELECT 1 FROM clean b
         WHERE b.entity_id = a.entity_id AND b.resource_accessed IS NOT DISTINCT FROM a.resource_accessed
           AND (b."timestamp" < a."timestamp" OR (b."timestamp" = a."timestamp" AND b.session_id < a.session_id))
       ) THEN 0 ELSE 1 END AS new_resource_flag
FROM clean a
