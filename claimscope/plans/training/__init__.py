"""Training and selection of cost and litigation models."""
