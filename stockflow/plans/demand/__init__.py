"""Daily demand jobs: request aggregation, planned demand and actual demand."""
