"""Jobs that connect sources, operators and lakehouse tables."""
