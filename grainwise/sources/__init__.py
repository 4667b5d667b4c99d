"""Data sources and sinks: raw extracts, published releases and the SQL catalog."""
