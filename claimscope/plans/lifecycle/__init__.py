"""Model registration, promotion, scoring and end-to-end pipeline orchestration."""
