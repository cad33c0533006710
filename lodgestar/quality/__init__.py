"""Data-quality checks, profiling and PII scans."""
