"""Input tables, declared schemas, and sinks."""
