-- uses: attribution_comparison
SELECT * FROM attribution_comparison
