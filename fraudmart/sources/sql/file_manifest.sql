SELECT file_id, folder, regexp_extract(file_name, '^(.*)_', 1) AS kind,
       regexp_extract(file_name, '\d{8}') AS file_token,
       CASE WHEN file_token[5:] <> '0000' THEN
           try_cast(concat_ws('-', file_token[5:], file_token[3:4], file_token[:2]) AS DATE)
       END AS file_dt,
       octet_length(content)::BIGINT AS size_bytes
FROM raw_files
WHERE regexp_full_match(
    file_name, 'transactions_\d{8}\.txt|(terminals|passport_blacklist)_\d{8}\.xlsx')
