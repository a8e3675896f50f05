WITH ${abc: 'all time'}
SELECT sku_id, revenue FROM abc
