-- uses: fact_conversions
SELECT * FROM fact_conversions
