"""Analytical queries over the fact table for analysts and dashboards."""
