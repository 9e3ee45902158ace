"""Synthetic test data and simple, unoptimized reference implementations."""
