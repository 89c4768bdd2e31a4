-- Stored revenue by hour, class and zone, for the UTC day on which the lake's newest ride was archived.
SELECT hour_start AS window_start, confort, cluster_id, CAST(sum(euros) AS DOUBLE) AS revenue_eur
FROM (SELECT timezone('UTC', window_start) AS hour_start, confort, cluster_id,
             CAST(revenue_eur AS DECIMAL(38, 9)) AS euros
      FROM hourly_revenue) AS stored
WHERE CAST(hour_start AS DATE) = (SELECT CAST(max(agent_timestamp) AS DATE) FROM lake_rides)
GROUP BY hour_start, confort, cluster_id
ORDER BY hour_start
