"""Centroid model initialization, training and inference."""
