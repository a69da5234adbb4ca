"""Column expressions for value parsing, JSON paths, protocol rules and planar geometry."""
