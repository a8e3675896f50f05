SELECT ${rounded_percent} AS service_level_pct
FROM (SELECT sum(units_sold) AS part, sum(demand_units) AS whole FROM fact_inventory)
