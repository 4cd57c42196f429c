-- uses: active_store_days, forecast_precipitation_fill
WITH kinds AS (
    SELECT store_id, total_precipitation >= 1 AS wet, count(*) AS days, avg(total_sales) AS mean,
           CAST(
               CAST((CAST(sum(total_sales) * 200 AS HUGEINT) + days) // (2 * days) AS DECIMAL(30, 0)) * 0.01
               AS DECIMAL(30, 2)
           ) AS rounded
    FROM active_store_days AS s
    JOIN forecast_precipitation_fill AS w ON w.city_name = s.city_name AND w.date = s.report_date
    WHERE forecast_slots > 0
    GROUP BY 1, 2
)
SELECT store_id,
       max(if(wet, days, 0)) AS wet_days,
       max(if(wet, 0, days)) AS dry_days,
       max(rounded) FILTER (wet) AS avg_wet_sales,
       max(rounded) FILTER (NOT wet) AS avg_dry_sales,
       max(mean) FILTER (wet) / nullif(max(mean) FILTER (NOT wet), 0) AS wet_to_dry
FROM kinds
GROUP BY store_id
