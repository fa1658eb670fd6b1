"""Models trained on rows before a time cutoff and evaluated on the rows after it."""
