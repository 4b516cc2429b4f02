-- uses: feed_lines, cell_readings
WITH delays AS (
    SELECT *, make_timestamp(epoch_us(received_at)) AS received,
        (epoch_us(received_at) - epoch_us(as_instant)) / 3600e6 AS delay
    FROM feed_lines LEFT JOIN cell_readings ON cell = f[2]
)
SELECT date_trunc('hour', received) AS received_hour, count(DISTINCT delivery_id) AS deliveries,
    count(*) AS total_lines,
    count(*) FILTER (status = 'ok') AS ok_lines, count(*) FILTER (status = 'malformed') AS malformed_lines,
    count(*) FILTER (status = 'ok' AND delay IS NULL) AS undated_lines, count(*) FILTER (delay > 24) AS late_lines,
    max(delay) AS max_delay_hours
FROM delays GROUP BY ALL
