planned AS (
    SELECT *, tracking_type IS NOT DISTINCT FROM 'serialised' AS serialised,
        base_daily_demand * (1 + trend_per_year::DOUBLE * t / 365)
            * if(serialised, 1, 1 + weekly_amplitude * sin(2 * pi() * isodow(date) / 7)) AS curve,
        if(curve IS NULL, NULL, greatest(curve, if(serialised, 0.002, 0.05))) AS expected_units
    FROM dim_sku JOIN sku_days USING (sku_id)
)
