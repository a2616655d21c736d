"""Relational operators over the star schema and the flat measurement table."""
