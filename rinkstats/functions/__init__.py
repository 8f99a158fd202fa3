"""Column functions: arithmetic, casts, page addresses and text cleaning."""
