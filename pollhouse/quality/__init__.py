"""Data quality checks: profiling, audits, duplicate detection and source monitoring."""
