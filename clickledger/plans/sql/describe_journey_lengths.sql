SELECT scope, count(v) AS value_count, avg(v) AS mean_value, stddev_samp(v) AS std_value, min(v) AS min_value,
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max_value
FROM (VALUES ('all_clicks'), ('in_journey')) AS scopes(scope)
LEFT JOIN (SELECT CAST(click_nb AS DOUBLE) AS v FROM ad_events WHERE click = 1) ON scope = 'all_clicks' OR v > 0
GROUP BY scope
