SELECT load_day, count(*) AS event_count, count(*) - count(days_late) AS undated_events,
       count(*) FILTER (days_late > 0) AS late_events, max(days_late) AS max_days_late,
       ifnull(sum(cost) FILTER (days_late > 0), 0) AS late_cost
FROM (SELECT *, load_day - CAST(floor("timestamp" / 86400) AS BIGINT) AS days_late FROM ad_events)
GROUP BY load_day
