-- Every delivered transaction, typed, and whether the warehouse can hold it.
WITH trimmed AS (
    SELECT row_id, file_dt, transaction_id, transaction_date,
           nullif(transaction_id, '') AS trans_id,
           nullif(oper_type, '') AS oper_type,
           nullif(oper_result, '') AS oper_result,
           nullif(regexp_replace(card_num, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), '')
               AS card_num,
           nullif(regexp_replace(terminal, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), '')
               AS terminal,
           nullif(regexp_replace(amount, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), '')
               AS amount
    FROM feed_transactions
), typed AS (
    SELECT *,
           CASE WHEN regexp_full_match(transaction_date,
                                       '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d')
                     AND transaction_date >= '0001'
                THEN try_cast(transaction_date AS TIMESTAMP) END AS trans_date,
           CASE WHEN regexp_full_match(amount, '[+-]?[0-9]+([.,][0-9]+)?')
                THEN try_cast(replace(amount, ',', '.') AS DECIMAL(18, 2)) END AS amt
    FROM trimmed
)
SELECT *,
       trans_id IS NOT NULL AND (amount IS NULL OR amt IS NOT NULL)
       AND greatest(length(trans_id), length(card_num), length(oper_type), length(oper_result),
                    length(terminal)) <= 32 AS is_valid
FROM typed
