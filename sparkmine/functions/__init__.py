"""Column expressions for numbers, labels, probabilities, distances, text, log lines and pixels."""
