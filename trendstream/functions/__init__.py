"""Column-level helpers: the epoch slot grid, text maps, tokens and report lines."""
