abc AS (
    SELECT *, ${rounded_percent} AS cum_pct,
        CASE WHEN cum_pct <= 80 THEN 'A' WHEN cum_pct <= 95 THEN 'B' ELSE 'C' END AS abc_class
    FROM (
        SELECT sku_id, period, revenue,
            sum(revenue) OVER (PARTITION BY period ORDER BY revenue DESC NULLS LAST) AS part,
            sum(revenue) OVER (PARTITION BY period) AS whole
        FROM (
            SELECT sku_id, $value AS period,
                round(sum(units_sold::DECIMAL(20, 2) * unit_price))::BIGINT AS revenue
            FROM fact_inventory JOIN dim_sku USING (sku_id)
            GROUP BY ALL
        )
    )
)
