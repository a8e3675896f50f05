"""Approximate reports and samples."""
