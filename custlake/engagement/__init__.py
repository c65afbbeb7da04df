"""Typed tables and customer engagement metrics built from support ticket and campaign contact documents."""
