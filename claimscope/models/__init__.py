"""Training, evaluation and persistence of claim cost models."""
