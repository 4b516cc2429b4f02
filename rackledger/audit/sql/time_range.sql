-- uses: audited_usage
SELECT min(instant) AS first_timestamp_utc, max(instant) AS last_timestamp_utc,
    count(DISTINCT strftime(instant, '%Y-%m')) AS utc_months
FROM audited_usage
