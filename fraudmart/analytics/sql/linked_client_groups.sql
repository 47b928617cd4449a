-- uses: client_links
WITH RECURSIVE reached(client_id, other) AS (
    SELECT client_id, client_id FROM dwh_dim_clients
    UNION
    SELECT client_id, dst FROM reached JOIN client_links ON src = other
)
SELECT client_id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY client_id
