-- uses: index_scores
SELECT * EXCLUDE (burden, cpi, income, supply),
       round((burden * 0.50 + cpi * 0.25 + income * 0.15 + supply * 0.10) * 10) / 10
           AS affordability_index
FROM index_scores
