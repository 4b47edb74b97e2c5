"""Column expressions: calendar parts of the pickup time, code labels, exact measures, file names."""
