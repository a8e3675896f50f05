WITH ${delivered_lines}
SELECT table_name, line_no, sku_id,
    CASE
        WHEN null_sku THEN 'null_sku'
        WHEN bad_date THEN 'bad_date'
        WHEN line_no > first_line_no THEN 'duplicate'
        WHEN unknown_sku THEN 'unknown_sku'
        WHEN bad_demand THEN 'bad_demand'
    END AS reason,
    if(reason = 'duplicate', first_line_no, NULL) AS first_line_no,
    if(reason = 'duplicate', content IS DISTINCT FROM first_content, NULL) AS conflicts
FROM delivered_lines
WHERE reason IS NOT NULL
