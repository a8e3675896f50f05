SELECT sku_id, sum(lost_sales_value).round()::BIGINT AS lost FROM fact_inventory GROUP BY ALL
