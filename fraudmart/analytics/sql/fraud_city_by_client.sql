-- uses: owned_transactions
SELECT trans_id, client_id, trans_date AS event_dt, terminal_city,
       lag(trans_id) OVER of_client AS prev_trans_id,
       lag(terminal_city) OVER of_client AS prev_city,
       lag(card_num) OVER of_client = card_num AS same_card
FROM owned_transactions
WHERE oper_result = 'SUCCESS' AND trans_date IS NOT NULL
WINDOW of_client AS (PARTITION BY client_id ORDER BY trans_date, trans_id)
QUALIFY prev_city <> terminal_city
    AND trans_date - lag(trans_date) OVER of_client <= INTERVAL 60 MINUTE
