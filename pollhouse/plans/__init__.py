"""Lakehouse batch jobs, from fetched API responses to the published report."""
