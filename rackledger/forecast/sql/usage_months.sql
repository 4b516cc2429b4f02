-- uses: usage_facts
SELECT generate_series(date_trunc('month', min(day)), date_trunc('month', max(day)), INTERVAL 1 MONTH) AS months
FROM usage_facts
