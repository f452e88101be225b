"""Batch jobs that publish and maintain tables. All jobs are safe to rerun."""
