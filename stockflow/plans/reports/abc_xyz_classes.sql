WITH ${abc: 'all time'}
SELECT sku_id, abc_class,
    if(avg(demand_units) > 0, stddev_pop(demand_units) / avg(demand_units), NULL) AS demand_cv,
    CASE
        WHEN round(demand_cv, 12) <= 0.5 THEN 'X'
        WHEN round(demand_cv, 12) <= 1 THEN 'Y'
        ELSE 'Z'
    END AS xyz_class
FROM abc JOIN fact_inventory USING (sku_id)
GROUP BY sku_id, abc_class
