-- uses: vote_totals
SELECT side, place::INT AS place, user_id, total_votes_count
FROM (
    SELECT *, row_number() OVER (ORDER BY total_votes_count DESC, user_id) AS head,
           count(*) OVER () + 1 - head AS tail
    FROM vote_totals
) UNPIVOT (place FOR side IN (head, tail))
WHERE place <= 5
