"""Reusable multi-row operators that stay distributed under skew."""
