SELECT entity_id, entity_type FROM entity_profiles WHERE contains(entity_id, '000001') ORDER BY entity_id LIMIT 30
