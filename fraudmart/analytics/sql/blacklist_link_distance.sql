-- uses: client_links, cleaned_blacklist
WITH RECURSIVE reached(client_id, distance, nearest_listed) USING KEY (client_id) AS (
    SELECT client_id, 0, client_id FROM dwh_dim_clients
    WHERE passport_num IN (SELECT passport_num FROM cleaned_blacklist)
    UNION ALL
    SELECT dst, min(distance) + 1, min(nearest_listed)
    FROM reached JOIN client_links ON src = client_id
    WHERE dst NOT IN (SELECT client_id FROM recurring.reached)
    GROUP BY dst
)
SELECT * FROM reached
