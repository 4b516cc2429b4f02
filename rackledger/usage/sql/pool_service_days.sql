-- uses: usage_facts, pool_facts
SELECT p.*, day
FROM (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM usage_facts)
JOIN pool_facts p ON day BETWEEN start_date AND coalesce(end_date, DATE '9999-12-31')
