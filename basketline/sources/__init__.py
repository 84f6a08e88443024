"""Readers and writers for input tables, landed CSV files, warehouse tables and scratch space."""
