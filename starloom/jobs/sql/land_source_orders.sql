SELECT *, count(*) AS copies FROM source_orders GROUP BY ALL
