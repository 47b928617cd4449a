-- Every pair of clients who share a passport or a phone, in both directions.
SELECT a.client_id AS src, b.client_id AS dst
FROM dwh_dim_clients a JOIN dwh_dim_clients b USING (passport_num)
WHERE passport_num <> ''
UNION
SELECT a.client_id, b.client_id
FROM dwh_dim_clients a JOIN dwh_dim_clients b USING (phone)
WHERE phone NOT IN ('', '+0 000 000-00-00')
