-- Lake rides tagged with the nearest zone centroid (squared Euclidean
-- distance in degrees, ties to the lowest id; NULL without a position).
SELECT r.*,
  CASE WHEN r.client_lat IS NOT NULL AND r.client_lon IS NOT NULL THEN (
    SELECT c.cluster_id FROM zone_centroids AS c
    ORDER BY (c.lat - r.client_lat) * (c.lat - r.client_lat)
           + (c.lon - r.client_lon) * (c.lon - r.client_lon), c.cluster_id
    LIMIT 1) END AS cluster_id
FROM lake_rides AS r
