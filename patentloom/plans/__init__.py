"""End-to-end jobs. Each takes paths, writes its outputs and returns a DataFrame describing them."""
