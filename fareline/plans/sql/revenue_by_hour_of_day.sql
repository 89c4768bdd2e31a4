SELECT CAST(hour(agent_timestamp) AS INTEGER) AS hour, confort, count(*) AS rides,
       CAST(sum(CAST(travel_cost AS DECIMAL(38, 9))) AS DOUBLE) AS revenue_eur
FROM lake_rides
WHERE agent_timestamp IS NOT NULL
GROUP BY ALL
