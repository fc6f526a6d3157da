"""The bronze, silver and gold layers, and the refresh that builds all eight tables."""
