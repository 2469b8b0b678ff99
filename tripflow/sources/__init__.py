"""Table and topic sources and sinks, and seeded data generators."""
