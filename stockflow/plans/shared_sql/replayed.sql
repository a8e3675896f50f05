replayed AS (
    SELECT sku_id, scenario, 0::BIGINT AS day, stock::DOUBLE AS stock, on_order::DOUBLE AS on_order,
        due::BIGINT AS due, 0::DOUBLE AS received, 0::DOUBLE AS lost, 0::DOUBLE AS ordered
    FROM opening
    UNION ALL
    SELECT sku_id, scenario, day, closing, awaited + placed, if(placed > 0, day + delay, due),
        arrived, shortfall, placed
    FROM (
        SELECT today.*, due,
            if(due = today.day, on_order, 0) AS arrived,
            on_order - arrived AS awaited,
            stock + arrived - demand_units AS balance,
            if(balance > 1e-7, balance, 0) AS closing,
            if(balance < -1e-7, -balance, 0) AS shortfall,
            CASE
                WHEN awaited > 0 OR closing > point + 1e-7 OR top - closing <= 1e-7 THEN 0
                WHEN serialised THEN ceil(top - closing - 1e-7)
                ELSE top - closing
            END AS placed
        FROM replayed AS yesterday
        JOIN runs AS today
            ON today.sku_id = yesterday.sku_id
            AND today.scenario = yesterday.scenario
            AND today.day = yesterday.day + 1
    )
),
played AS (SELECT * FROM runs JOIN replayed USING (sku_id, scenario, day))
