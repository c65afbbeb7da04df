"""Skew-resistant relational operators that stay exact and distributed when one key holds a large share of the rows."""
