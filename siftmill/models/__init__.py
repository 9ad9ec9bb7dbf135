"""Classifiers and embeddings trained on DataFrames. The driver collects only weights and other fixed-size state."""
