-- uses: backfill
SELECT backfill.*, min(day + 1)::TIMESTAMP AS stale_since
FROM backfill
JOIN (
    SELECT event_dt, passport, event_type, max(report_dt) AS last_given FROM rule_hits GROUP BY ALL
) USING (event_dt, passport, event_type)
JOIN loaded_days ON day + 1 > last_given
GROUP BY ALL
