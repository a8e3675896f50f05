WITH ${abc: 'all time'}
SELECT sku_id, revenue, part::BIGINT AS running_total, whole::BIGINT AS grand_total, cum_pct,
    abc_class
FROM abc
ORDER BY revenue DESC NULLS LAST, sku_id
