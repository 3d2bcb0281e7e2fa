"""Column expressions: decoding, time parsing, labels, map cells, seeded draws."""
