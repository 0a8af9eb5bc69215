SELECT * EXCLUDE (load_day) FROM ad_events WHERE click = 1 ORDER BY ALL NULLS LAST LIMIT 3
