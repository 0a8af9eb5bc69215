-- uses: fact_conversions
SELECT total_touches, count(*) AS journeys, avg(journey_span_seconds) AS mean_span_seconds,
       sum(total_journey_cost) AS total_spend, avg(total_journey_cost) AS cost_per_journey
FROM fact_conversions
GROUP BY total_touches
