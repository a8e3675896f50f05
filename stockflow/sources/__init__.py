"""I/O for Parquet tables, CSV files, SQL files and the shared working directory."""
