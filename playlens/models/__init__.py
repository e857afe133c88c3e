"""Recommendation, clustering and topic models."""
