-- uses: attribution_comparison
SELECT * FROM attribution_comparison WHERE attribution_model = 'linear'
