"""Sketch-based estimates of metrics that would require a large shuffle to compute exactly."""
