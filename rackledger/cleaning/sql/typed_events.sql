-- uses: raw_events, cell_readings
SELECT e.event_id, e.event_type,
    CASE WHEN trim(e.region, ' ') <> '' THEN e.region END AS region,
    (SELECT as_id FROM cell_readings WHERE cell = e.team_id) AS team_id,
    (SELECT as_id FROM cell_readings WHERE cell = e.product_id) AS product_id,
    (SELECT as_instant FROM cell_readings WHERE cell = e.start_timestamp_utc) AS starts,
    (SELECT as_instant FROM cell_readings WHERE cell = e.end_timestamp_utc) AS ends
FROM raw_events e
