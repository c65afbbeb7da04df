"""Readers for operational source systems: relational databases, document collections and their file exports."""
