"""Claim frequency and severity by region, time period and store."""
