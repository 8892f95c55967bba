"""Operators that prepare training text at corpus scale: cleaning, deduplication, scanning, tokens and packing."""
