-- uses: raw_events
WITH searches AS (
    SELECT *, unnest(['rollback', 'failover', 'capacity', '冷却']) AS term,
        translate(event_description, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded
    FROM raw_events
)
SELECT event_id, term, event_type, (len(string_split(folded, term)) - 1)::INT AS occurrences,
    instr(folded, term)::INT AS first_position
FROM searches WHERE contains(folded, term)
