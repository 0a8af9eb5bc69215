SELECT click_nb, count(*) AS click_count,
       CAST(row_number() OVER (ORDER BY count(*) DESC, click_nb) AS INTEGER) AS frequency_rank
FROM ad_events
WHERE click = 1 AND click_nb IS NOT NULL
GROUP BY click_nb
QUALIFY frequency_rank <= 10
