"""Unload time reports by load, client, product, supplier and dock."""
