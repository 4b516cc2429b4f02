-- uses: pool_facts
WITH RECURSIVE links AS (
    FROM pool_facts WHERE team_id IS NOT NULL AND contract_id IS NOT NULL
), reachable(team_id, other) AS (
    SELECT team_id, team_id FROM links
    UNION
    SELECT r.team_id, b.team_id FROM reachable r JOIN links a ON a.team_id = r.other JOIN links b USING (contract_id)
)
SELECT r.team_id, min(other) AS group_id, count(DISTINCT other) AS group_teams,
    count(DISTINCT contract_id) AS group_contracts, sum(greatest(gpu_count, 0))::BIGINT AS group_gpus
FROM reachable r JOIN links ON links.team_id = other GROUP BY ALL
