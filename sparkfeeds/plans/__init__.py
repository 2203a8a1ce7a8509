"""Batch jobs over the feeds: loads, order and forecast analytics, master data and quality checks."""
