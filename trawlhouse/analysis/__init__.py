"""Reports and estimates on stations, catches, lengths and ages."""
