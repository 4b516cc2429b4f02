-- The normalized form of each id in the planning tables.
SELECT id,
    nullif(upper(replace(regexp_replace(id, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'), '_', '-')), '') AS normal
FROM (SELECT contract_id AS id FROM commitment_contracts UNION SELECT team_id FROM action_costs)
