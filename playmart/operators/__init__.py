"""Reusable DataFrame operators: joins, windows, keys, top-k, constraints and sketches."""
