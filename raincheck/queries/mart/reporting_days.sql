SELECT CAST(unnest(generate_series(DATE '2025-12-15', DATE '2026-04-20', INTERVAL 1 DAY)) AS DATE) AS day
