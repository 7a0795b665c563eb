"""Retail jobs: silver loads, dimensions, facts, prices, stock measures,
reports, sales analytics and data-quality checks."""
