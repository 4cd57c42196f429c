-- uses: mart_refresh_job
SELECT 'mart.daily_sales_weather' AS table_name,
       (SELECT count(*) FROM mart_refresh_job WHERE run IN (etl_created_at, etl_updated_at)) AS rows_affected,
       run AS refreshed_at
FROM (VALUES (TIMESTAMP '2026-04-14 12:00:00'), (TIMESTAMP '2026-04-21 12:00:00')) AS runs (run)
