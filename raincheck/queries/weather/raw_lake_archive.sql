SELECT strftime(extraction_timestamp, 'weather/year=%Y/month=%m/day=%d/hour=%H') AS lake_folder,
       count(*) AS payload_count,
       count(DISTINCT city_name) AS city_count,
       CAST(sum(length(raw_json)) AS BIGINT) AS payload_chars
FROM weather_raw
GROUP BY ALL
