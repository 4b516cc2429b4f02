-- uses: cost_by_team, cost_by_procurement, gpu_model_utilization, workload_volume, monthly_cost_trend
SELECT 'cost_by_team' AS report, team_id AS group_1, NULL::VARCHAR AS group_2, metric, value
FROM cost_by_team UNPIVOT INCLUDE NULLS (value FOR metric IN (total_cost_usd, cost_share_pct))
UNION ALL SELECT 'cost_by_procurement', procurement_model, NULL, metric, value
FROM cost_by_procurement UNPIVOT INCLUDE NULLS (value FOR metric IN (billing_rows, total_cost_usd, cost_share_pct))
UNION ALL SELECT 'gpu_model_utilization', gpu_model, NULL, metric, value
FROM gpu_model_utilization UNPIVOT INCLUDE NULLS (value FOR metric IN (inventory_gpu_count, avg_gpu_utilization_pct))
UNION ALL SELECT 'workload_volume', workload_type, volume_unit, metric, value
FROM workload_volume UNPIVOT INCLUDE NULLS (value FOR metric IN (total_business_volume, avg_gpu_utilization_pct))
UNION ALL SELECT 'monthly_cost_trend', invoice_month, NULL, metric, value
FROM monthly_cost_trend UNPIVOT INCLUDE NULLS (value FOR metric IN (total_cost_usd, month_over_month_pct))
