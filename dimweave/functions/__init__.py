"""Column-level helpers: message decoding and rule text handling."""
