"""Data sources and storage: input tables, the archive API and the warehouse."""
