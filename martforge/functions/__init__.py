"""Column expressions shared by the models: keys, bands, labels, rounding and ratios."""
