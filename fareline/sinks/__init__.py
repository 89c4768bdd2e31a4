"""Writers for quarantine, JSON lake, warehouse, hourly and index tables."""
