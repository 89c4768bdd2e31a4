SELECT timezone('UTC', window_start) AS window_start, confort, cluster_id,
       CAST(sum(CAST(revenue_eur AS DECIMAL(38, 9))) AS DOUBLE) AS revenue_eur
FROM hourly_revenue
GROUP BY ALL
