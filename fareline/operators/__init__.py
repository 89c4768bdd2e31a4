"""Ride operators: validation, pricing, flattening, revenue, zones."""
