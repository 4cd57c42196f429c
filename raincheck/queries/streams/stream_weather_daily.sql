-- uses: city_day_weather
SELECT * EXCLUDE (with_replays) FROM city_day_weather WHERE NOT with_replays
