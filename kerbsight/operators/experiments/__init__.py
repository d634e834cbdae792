"""Parse training run artifacts and compare experiments."""
