"""DataFrame transforms: cleaning, summaries, profiles, sketches, graphs, models."""
