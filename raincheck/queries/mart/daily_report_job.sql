-- uses: daily_report
SELECT * FROM daily_report
