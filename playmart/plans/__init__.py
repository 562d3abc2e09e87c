"""Logical plans: the star-schema transforms, reports, quality checks and batch jobs."""
