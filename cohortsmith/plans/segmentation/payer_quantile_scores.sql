-- uses: scores_by_population
SELECT * EXCLUDE (population) FROM scores_by_population WHERE population = 'payers'
