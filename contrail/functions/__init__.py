"""Column expressions: geometry, text cleaning and calendar keys."""
