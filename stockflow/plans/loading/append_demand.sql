WITH staged AS (
    SELECT *, false AS appended FROM fact_daily_demand
    UNION ALL
    SELECT sku_id, ${day: date} AS day, TRY_CAST(${truncated: demand_units} AS INTEGER), true
    FROM raw_daily_demand
    WHERE sku_id <> '' AND day IS NOT NULL
)
SELECT date_trunc('month', date)::DATE AS month,
    count(*) FILTER (NOT appended) AS stored_rows,
    count(*) FILTER (appended) AS appended_rows,
    count(DISTINCT sku_id) AS distinct_skus,
    count(*) FILTER (copy = 2) AS repeated_keys,
    coalesce(sum(demand_units), 0)::BIGINT AS total_demand
FROM (SELECT *, row_number() OVER (PARTITION BY sku_id, date) AS copy FROM staged)
GROUP BY month
