-- uses: daily_scoring_runs as scoring_runs, fraud_report
SELECT * FROM fraud_report
