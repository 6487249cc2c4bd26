WITH RECURSIVE reached (account_id, other_id) AS (
    SELECT DISTINCT ac_id, ac_id FROM bank_disposition WHERE ac_id IS NOT NULL
    UNION
    SELECT reached.account_id, onward.ac_id
    FROM reached
    JOIN bank_disposition AS held ON held.ac_id = reached.other_id
    JOIN bank_disposition AS onward USING (clnt_identn_nbr)
    WHERE onward.ac_id IS NOT NULL
)
SELECT account_id, min(other_id) AS group_id FROM reached GROUP BY account_id
