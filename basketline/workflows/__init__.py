"""Batch jobs that write to the warehouse: loading, index calculation, reporting and maintenance."""
