"""Models trained on the trusted readings and the training table."""
