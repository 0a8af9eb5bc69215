-- uses: model_totals
SELECT * EXCLUDE (renumbered) FROM model_totals WHERE NOT renumbered
