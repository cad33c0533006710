"""Audit logging and reporting for load runs and validation results."""
