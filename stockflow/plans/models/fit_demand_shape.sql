WITH ${series},
points AS (
    SELECT sku_id, demand_units AS y, (day - 1) / 365 AS t, sin(2 * pi() * isodow(date) / 7) AS w
    FROM series
    WHERE days >= 28
),
fits AS (
    SELECT sku_id, var_pop(t) * var_pop(w) - covar_pop(t, w) ** 2 AS determinant,
        (covar_pop(y, t) * var_pop(w) - covar_pop(y, w) * covar_pop(t, w)) / determinant AS b,
        (covar_pop(y, w) * var_pop(t) - covar_pop(y, t) * covar_pop(t, w)) / determinant AS c,
        avg(y) - b * avg(t) - c * avg(w) AS a
    FROM points
    GROUP BY sku_id
)
SELECT sku_id, count(*) AS days, a AS base_daily_demand,
    if(a > 0.001, b / a, NULL) AS trend_per_year, if(a > 0.001, c / a, NULL) AS weekly_amplitude,
    sqrt(avg((y - a - b * t - c * w) ** 2)) / nullif(avg(y), 0) AS noise_cv
FROM points JOIN fits USING (sku_id)
GROUP BY sku_id, a, b, c
