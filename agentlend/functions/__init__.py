"""Column builders: calendar periods, feature labels, bureau amounts, pricing."""
