"""Model inputs: features, encodings, splits, samples and profiling reports."""
