"""The incident cleaner and its data-quality side outputs."""
