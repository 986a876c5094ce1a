-- uses: vote_totals
SELECT * FROM vote_totals WHERE total_votes_count <= 4000
