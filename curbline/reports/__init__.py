"""Reports on street-hail trips: popularity, tips, travel times and trends."""
