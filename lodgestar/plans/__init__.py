"""End-to-end jobs: warehouse runs, dashboard refreshes and the open dataset."""
