, prev AS (
  SELECT session_id, geo_lat, geo_lon,
         lag(geo_lat) OVER w AS plat, lag(geo_lon) OVER w AS plon,
         (epoch_us("timestamp") - epoch_us(lag("timestamp") OVER w)) / 1e6 AS gap
  FROM clean
  WINDOW w AS (PARTITION BY entity_id ORDER BY "timestamp", session_id)
), dist AS (
  SELECT session_id, gap,
         CASE WHEN geo_lat IS NULL OR geo_lon IS NULL OR plat IS NULL OR plon IS NULL THEN NULL
              ELSE 2 * 6371.0 * asin(sqrt(least(1.0,
                pow(sin(radians(geo_lat - plat) / 2), 2)
                + cos(radians(plat)) * cos(radians(geo_lat)) * pow(sin(radians(geo_lon - plon) / 2), 2)))) END AS d
  FROM prev
)
SELECT session_id, d AS geo_distance_km,
       CASE WHEN d IS NULL THEN NULL ELSE d / greatest(gap / 3600.0, 1e-6) END AS implied_speed_kmh
FROM dist
