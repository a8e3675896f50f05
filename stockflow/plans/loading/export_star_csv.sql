WITH cells AS (
    SELECT 'dim_sku' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_sku)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'fact_daily_demand', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM fact_daily_demand)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'fact_inventory', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM fact_inventory)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
),
declared AS (
    SELECT 'dim_sku' AS table_name, column_name, column_type FROM (DESCRIBE dim_sku)
    UNION ALL
    SELECT 'fact_daily_demand', column_name, column_type FROM (DESCRIBE fact_daily_demand)
    UNION ALL
    SELECT 'fact_inventory', column_name, column_type FROM (DESCRIBE fact_inventory)
)
SELECT table_name, column_name, count(cells.column_name) AS row_count,
    row_count - count(value) AS null_count, count(DISTINCT value) AS distinct_count,
    if(column_type = 'VARCHAR', coalesce(sum(length(value)), 0), NULL)::BIGINT AS text_length
FROM declared LEFT JOIN cells USING (table_name, column_name)
GROUP BY table_name, column_name, column_type
