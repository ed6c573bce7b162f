"""Evaluation of the two external models using their logged claim scores."""
