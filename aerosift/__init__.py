"""aerosift: air-quality sensor analytics on Apache Spark.

The package lands raw API responses, flattens and validates sensor readings,
keeps a normalised detail layer (sensors, records, weather, particles and
locations), aggregates readings into a 30-minute mart with the US EPA PM2.5
Air Quality Index, and answers dashboard and data-quality questions over them.
Everything is expressed as DataFrame transformations so that Catalyst plans
the work and the cluster executes it.
"""

__all__ = ["session", "schemas"]
