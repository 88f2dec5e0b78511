"""Column expressions for names, labels, URLs and cell values."""
