-- uses: clicks
SELECT CAST(place AS INTEGER) AS category_no, CAST(code AS VARCHAR) AS category_value, count(*) AS click_count,
       count(DISTINCT uid) AS unique_users, sum(cost) AS total_spend,
       ifnull(sum(1 / nullif(n, 0)) FILTER (conversion = 1 AND n > 0), 0) AS linear_conversions,
       total_spend / nullif(linear_conversions, 0) AS cpa
FROM (SELECT *, unnest(categories) AS code, unnest(range(1, 10)) AS place FROM clicks)
GROUP BY place, code
