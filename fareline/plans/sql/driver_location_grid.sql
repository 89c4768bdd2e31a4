SELECT 12 AS zoom,
       GREATEST(LEAST(CAST(floor((driver_lon + 180) / 360 * 4096) AS INTEGER), 4095), 0) AS x,
       GREATEST(LEAST(CAST(floor((1 - ln(tan(radians(driver_lat)) + 1 / cos(radians(driver_lat))) / pi()) / 2 * 4096) AS INTEGER), 4095), 0) AS y,
       count(*) AS rides
FROM lake_rides
WHERE driver_lat IS NOT NULL AND driver_lon IS NOT NULL
  AND abs(driver_lat) <= 85.05112878 AND driver_lon >= -180 AND driver_lon < 180
GROUP BY ALL
