"""Evaluation of low-review risk scores from the built-in models or any external model."""
