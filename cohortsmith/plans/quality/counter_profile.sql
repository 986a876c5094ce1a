-- uses: new_profiles
SELECT counter, count(id) AS users, count(DISTINCT value) AS distinct_values,
       count(*) FILTER (value <> 0) AS nonzero_users, count(*) FILTER (value < 0) AS negative_users,
       100 * nonzero_users / nullif(users, 0) AS nonzero_percent
FROM (VALUES ('report_count'), ('pending_chat'), ('pending_votes')) AS counters (counter)
LEFT JOIN (
    FROM new_profiles
    UNPIVOT INCLUDE NULLS (value FOR counter IN (report_count, pending_chat, pending_votes))
) USING (counter)
GROUP BY counter
