-- uses: typed_billing, pool_records
SELECT b.*,
    coalesce(b.team_id_normalized, p.team_id_normalized) AS attributed_team_id,
    if(b.team_id_normalized IS NULL, 'inventory', 'billing') AS team_attribution_source
FROM typed_billing b LEFT JOIN pool_records p USING (resource_pool_id_normalized)
