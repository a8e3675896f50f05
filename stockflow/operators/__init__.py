"""DataFrame-to-DataFrame transformations.

All operators rely on two assumptions about data size. First, fact tables have one row per SKU and
day, so a SKU's history is bounded by the date range and can be processed in a single task. Second,
everything else is unbounded: requests per SKU, delivered lines per key and SKUs per category are
aggregated before the shuffle, or split into blocks.
"""
