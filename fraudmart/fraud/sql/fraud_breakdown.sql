-- uses: fraud_report
SELECT event_type, event_label, count(*) AS cnt,
       (row_number() OVER (ORDER BY count(*) DESC, event_label))::INT AS position
FROM fraud_report
JOIN (VALUES
    -- The wording of each event type in the bank's official report.
    ('passport', 'Операция по просроченному или заблокированному паспорту'),
    ('contract', 'Операция при недействующем договоре'),
    ('city', 'Операции в разных городах в течение 1 часа'),
    ('amount', 'Попытка подбора суммы (цепочка за 20 минут)')
) AS labels(event_type, event_label) USING (event_type)
GROUP BY event_type, event_label
