WITH ${series}
SELECT sku_id, count(*) AS days, count(nullif(demand_units, 0)) AS demand_days,
    count(*) / nullif(demand_days, 0) AS mean_interval,
    var_pop(nullif(demand_units, 0)) / avg(nullif(demand_units, 0)) ** 2 AS size_cv2,
    CASE
        WHEN demand_days = 0 THEN 'none'
        WHEN round(mean_interval, 12) < 1.32
            THEN if(round(size_cv2, 12) < 0.49, 'smooth', 'erratic')
        ELSE if(round(size_cv2, 12) < 0.49, 'intermittent', 'lumpy')
    END AS pattern
FROM series
GROUP BY sku_id
