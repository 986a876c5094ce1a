-- Payments with the amount that their product id names.
SELECT *,
       CASE WHEN length(regexp_extract(productid, '[0-9]+')) BETWEEN 1 AND 9
            THEN try_cast(regexp_extract(productid, '[0-9]+') AS BIGINT) END AS amount
FROM accounts_paymenthistory
