"""Column expressions for text, dates, numbers and college codes. None of them raises on malformed input."""
