"""Claim ingestion from incidents, branch exports and revisions, with data quality checks."""
