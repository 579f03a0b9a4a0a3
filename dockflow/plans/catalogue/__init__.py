"""Product, client and supplier master data."""
