WITH ${abc: 'all time'}
SELECT abc_class, count(*) AS sku_count, 100 * count(*) / (SELECT count(*) FROM abc) AS sku_pct,
    coalesce(sum(revenue), 0)::BIGINT AS revenue,
    100 * coalesce(sum(revenue), 0) / nullif(max(whole), 0) AS revenue_pct
FROM abc
GROUP BY abc_class
