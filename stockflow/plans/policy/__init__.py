"""Reorder levels, order proposals, and stock and budget allocation."""
