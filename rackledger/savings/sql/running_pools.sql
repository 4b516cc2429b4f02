-- uses: pool_service_days
SELECT * EXCLUDE (day), day AS today FROM pool_service_days
WHERE day = (SELECT max(day) FROM usage_facts) AND gpu_count > 0
