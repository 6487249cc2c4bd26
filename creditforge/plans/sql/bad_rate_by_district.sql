SELECT
    d.district_id, district_name, region, avg_sal, unemployment_rate_95,
    count(loan_id) AS n_loans,
    count(*) FILTER (response = 0) AS n_bad,
    n_bad / nullif(n_loans, 0) AS bad_rate,
    coalesce(sum(amount) FILTER (response = 0), 0)::BIGINT AS bad_amount
FROM (SELECT * FROM $labelled_loans WHERE response IS NOT NULL) AS l
LEFT JOIN $clean_accounts AS a USING (account_id)
FULL JOIN $clean_districts AS d ON d.district_id = a.district_id
GROUP BY d.district_id, district_name, region, avg_sal, unemployment_rate_95
