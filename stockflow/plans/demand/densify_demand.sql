WITH ${requests},
calendar AS (SELECT sku_id, DATE '2026-04-01' + unnest(range(91))::INTEGER AS date FROM dim_sku)
SELECT sku_id, date, coalesce(sum(demand_units), 0)::BIGINT AS demand_units
FROM calendar LEFT JOIN requests USING (sku_id, date)
GROUP BY sku_id, date
