"""Structured Streaming jobs that incrementally maintain Parquet tables, each as a ``ChangeLog``.

Each job takes streaming DataFrames and an ``output_dir`` and returns the started query. Without an
``interval``, the query processes all available data and stops. Rerunning it with the same directory
resumes from its checkpoint. Late data is never dropped.
"""
