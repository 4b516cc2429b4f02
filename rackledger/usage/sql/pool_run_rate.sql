-- uses: pool_facts
SELECT team_id, gpu_model, if(gpu_count >= 24, 'large', if(gpu_count >= 8, 'medium', 'small')) AS pool_size,
    count(*) AS pools, sum(gpu_count)::BIGINT AS gpus, avg(effective_hourly_rate_usd) AS avg_rate_usd,
    sum(gpu_count * effective_hourly_rate_usd) * 8760 AS annual_run_rate_usd
FROM pool_facts GROUP BY ALL
