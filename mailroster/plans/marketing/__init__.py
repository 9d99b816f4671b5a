"""Audience segmentation and newsletter revenue reporting."""
