-- uses: store_day_figures
SELECT * EXCLUDE (all_lines) FROM store_day_figures WHERE all_lines
