WITH RECURSIVE ${policy: day <= 120},
scenarios AS (SELECT (0.15 * unnest(range(31)))::DECIMAL(3, 2) AS z, 7 AS review_period),
${scenario_runs},
${full_opening},
${replayed},
sufficient AS (
    SELECT sku_id, z, point AS reorder_point,
        100 * sum(demand_units - lost) / nullif(sum(demand_units), 0) AS service_level_pct
    FROM played
    GROUP BY sku_id, z, point
    HAVING sum(lost) <= 0.05 * sum(demand_units) + 1e-7
    QUALIFY z = min(z) OVER (PARTITION BY sku_id)
)
SELECT *
FROM (SELECT DISTINCT sku_id FROM runs WHERE demand_units > 0) LEFT JOIN sufficient USING (sku_id)
