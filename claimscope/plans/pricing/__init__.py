"""Claim rating and cost allocation to segments and stores."""
