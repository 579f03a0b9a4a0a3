"""Invoices, their line items, and the links they provide between bookings and loads."""
