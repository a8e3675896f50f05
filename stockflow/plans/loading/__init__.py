"""Full loads, incremental merges and exports for the star schema."""
