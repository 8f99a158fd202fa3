"""Text-corpus operators: tokens, duplicates, screening, extraction and packing."""
