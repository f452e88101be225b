"""Data quality checks that account for dropped records and validate job inputs."""
