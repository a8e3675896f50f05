WITH ${series},
scored AS (
    SELECT sku_id, date, demand_units, avg(demand_units) OVER earlier AS baseline_mean,
        (demand_units - baseline_mean) / greatest(stddev_pop(demand_units) OVER earlier, 1) AS score
    FROM series
    WINDOW earlier AS (PARTITION BY sku_id ORDER BY date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
    QUALIFY day > 28 AND round(score, 11) > 3
)
SELECT scored.*, is_stockout IS NOT DISTINCT FROM 1 AS stocked_out
FROM scored LEFT JOIN fact_inventory USING (sku_id, date)
