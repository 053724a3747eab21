"""Readers: named tables, landing line tables and the parsers built on them."""
