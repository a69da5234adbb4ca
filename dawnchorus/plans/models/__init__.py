"""Estimates and fitted models: sketches, trends, occupancy, predictions and similarity."""
