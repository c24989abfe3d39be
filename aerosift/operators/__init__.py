"""DataFrame-to-DataFrame operators: validation, merges, geocoding, the mart and analytics."""
