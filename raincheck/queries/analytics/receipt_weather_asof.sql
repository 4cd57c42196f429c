-- uses: receipt_totals, city_observations
SELECT store_id, transaction_id, transaction_date, receipt_total,
       extraction_timestamp AS observed_at, extracted_temperature AS temperature, weather_main
FROM receipt_totals
JOIN stores USING (store_id)
LEFT JOIN city_observations AS o
  ON o.city_name = stores.city_name
 AND extraction_timestamp BETWEEN transaction_date - INTERVAL 6 HOUR AND transaction_date
QUALIFY row_number() OVER (
    PARTITION BY store_id, transaction_id, transaction_date ORDER BY extraction_timestamp DESC, ingestion_id DESC
) = 1
