"""Pattern mining across orders: market basket analysis, item substitutions and account linking."""
