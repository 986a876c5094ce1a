SELECT opened_times, records, records / sum(records) OVER () AS share,
       sum(records) OVER (ORDER BY opened_times NULLS LAST) / sum(records) OVER () AS running_share
FROM (SELECT opened_times, count(*) AS records FROM accounts_userquestionrecord GROUP BY 1)
