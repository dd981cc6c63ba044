"""Column expressions: text normalization, local-time parsing and zone conversion, coordinates."""
