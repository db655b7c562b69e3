-- The accounts with defaults and limits applied: principal p, rate r, term t, yearly and monthly deposits
-- c and m, and compoundings f.
(SELECT account_id, segment,
        least(greatest(coalesce({{finite|principal}}, 10000), 1000), 1000000) AS p,
        least(greatest(coalesce({{finite|annual_rate}}, 0.08), 0), 0.3) AS r,
        least(greatest(coalesce(term_years, 40), 1), 50) AS t,
        least(greatest(coalesce({{finite|annual_contribution}}, 0), 0), 200000) AS c,
        greatest(coalesce({{finite|monthly_deposit}}, 2000), 0) AS m,
        if(frequency IN (4, 12), frequency, 1) AS f
 FROM savings_accounts)
