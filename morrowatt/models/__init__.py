"""Gradient-boosted demand models: one per location, or one shared by all locations."""
