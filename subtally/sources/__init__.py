"""Readers that load tables, export files, stored responses and databases into typed DataFrames."""
