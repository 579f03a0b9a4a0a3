"""Standards, predictions and plans learned from historical scan and booking data."""
