-- uses: streamed_usage, typed_events
SELECT event_id, pool_id, count(DISTINCT timestamp_utc) AS readings, min(availability_pct) AS min_availability_pct,
    max(p95_latency_ms) AS max_latency_ms
FROM typed_events e JOIN streamed_usage u USING (team_id)
WHERE event_type = 'Incident' AND pool_id IS NOT NULL AND (e.product_id IS NULL OR e.product_id = u.product_id)
    AND timestamp_utc BETWEEN starts - INTERVAL 1 HOUR AND starts + INTERVAL 24 HOUR
GROUP BY ALL
