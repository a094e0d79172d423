SELECT entity_id, coalesce(list_transform(device_fingerprints,
           lambda d: coalesce(d.os, '') || '|' || coalesce(d.mac, '') || '|' || coalesce(d.protocol, '')), []::VARCHAR[])
       AS fingerprints
FROM entity_profiles
