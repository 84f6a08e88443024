"""Deterministic models fitted from distributed aggregates."""
