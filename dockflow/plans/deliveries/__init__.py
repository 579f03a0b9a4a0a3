"""Booked deliveries: manifests, docks, conflicts and purchase orders."""
