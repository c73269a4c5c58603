"""Reading tables with declared schemas, raw telemetry documents, and writing."""
