"""Reading input tables and storing results."""
