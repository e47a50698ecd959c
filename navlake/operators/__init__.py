"""DataFrame-to-DataFrame transforms used by batch and streaming jobs alike."""
