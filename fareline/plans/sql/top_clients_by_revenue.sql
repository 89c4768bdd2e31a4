SELECT CAST(row_number() OVER (ORDER BY revenue_eur DESC NULLS LAST, client_nom) AS INTEGER) AS rank,
       client_nom, revenue_eur, rides
FROM (
  SELECT client_nom, count(*) AS rides,
         CAST(sum(CAST(travel_cost AS DECIMAL(38, 9))) AS DOUBLE) AS revenue_eur
  FROM lake_rides WHERE client_nom IS NOT NULL GROUP BY client_nom
) AS per_client
QUALIFY rank <= 10
