"""Page filtering with URL host and path rules."""
