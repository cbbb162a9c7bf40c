"""MLlib models that predict low reviews and delivery time."""
