WITH ${requests},
delayed AS (
    SELECT *, received_at::DATE - date AS delay,
        100 * sum(demand_units) OVER (PARTITION BY date ORDER BY delay)
            >= 99 * sum(demand_units) OVER (PARTITION BY date) AS closes
    FROM requests
    JOIN (SELECT event_id, count(*) AS copies FROM demand_events GROUP BY event_id) USING (event_id)
)
SELECT date, count(*) AS request_count, sum(copies - 1)::BIGINT AS repeated_rows,
    sum(demand_units)::BIGINT AS demand_units,
    sum(if(delay >= 1, demand_units, 0))::BIGINT AS late_units,
    sum(if(delay >= 7, demand_units, 0))::BIGINT AS week_late_units,
    (min(delay) FILTER (closes))::INTEGER AS days_to_close
FROM delayed
GROUP BY date
