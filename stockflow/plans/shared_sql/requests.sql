requests AS (
    SELECT DISTINCT *, requested_at::DATE AS date
    FROM demand_events
    WHERE sku_id IS NOT NULL AND requested_at IS NOT NULL AND demand_units > 0
)
