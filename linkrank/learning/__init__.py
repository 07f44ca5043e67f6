"""Machine learning models based only on the link structure."""
