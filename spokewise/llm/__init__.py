"""Operators for preparing language-model training text: cleaning, de-duplication, scanning, mixing and sharding."""
