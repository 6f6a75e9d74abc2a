"""Stored Spark SQL report queries, run by name with named parameters."""
