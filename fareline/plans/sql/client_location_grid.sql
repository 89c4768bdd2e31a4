SELECT 12 AS zoom,
       GREATEST(LEAST(CAST(floor((client_lon + 180) / 360 * 4096) AS INTEGER), 4095), 0) AS x,
       GREATEST(LEAST(CAST(floor((1 - ln(tan(radians(client_lat)) + 1 / cos(radians(client_lat))) / pi()) / 2 * 4096) AS INTEGER), 4095), 0) AS y,
       count(*) AS rides
FROM lake_rides
WHERE client_lat IS NOT NULL AND client_lon IS NOT NULL
  AND abs(client_lat) <= 85.05112878 AND client_lon >= -180 AND client_lon < 180
GROUP BY ALL
