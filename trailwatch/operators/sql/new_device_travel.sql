, nd AS (
  SELECT a.session_id
  FROM clean a
  WHERE a.device_fingerprint IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM clean b
    WHERE b.entity_id = a.entity_id AND b.device_fingerprint = a.device_fingerprint
      AND (b."timestamp" < a."timestamp" OR (b."timestamp" = a."timestamp" AND b.session_id < a.session_id)))
)
, prev AS (
  SELECT session_id, geo_lat, geo_lon,
         lag(geo_lat) OVER w AS plat, lag(geo_lon) OVER w AS plon,
         (epoch_us("timestamp") - epoch_us(lag("timestamp") OVER w)) / 1e6 AS gap
  FROM clean
  WINDOW w AS (PARTITION BY entity_id ORDER BY "timestamp", session_id)
)
, travel AS (
  SELECT session_id, gap,
         CASE WHEN geo_lat IS NULL OR geo_lon IS NULL OR plat IS NULL OR plon IS NULL THEN NULL
              ELSE 2 * 6371.0 * asin(sqrt(least(1.0,
                pow(sin(radians(geo_lat - plat) / 2), 2)
                + cos(radians(plat)) * cos(radians(geo_lat)) * pow(sin(radians(geo_lon - plon) / 2), 2)))) END AS d
  FROM prev
)
, hits AS (
  SELECT c.session_id, c.entity_id, c."timestamp", c.source_ip, c.device_fingerprint, t.gap AS time_gap_seconds,
         t.d AS geo_distance_km,
         CASE WHEN t.d IS NULL THEN NULL ELSE t.d / greatest(t.gap / 3600.0, 1e-6) END AS implied_speed_kmh
  FROM nd JOIN entity_feats e ON e.session_id = nd.session_id
  JOIN clean c ON c.session_id = nd.session_id
  JOIN travel t ON t.session_id = nd.session_id
  WHERE e.is_cold_start = 0
)
SELECT *, row_number() OVER (ORDER BY implied_speed_kmh DESC NULLS LAST, session_id ASC) AS speed_rank FROM hits
