"""DataFrame-to-DataFrame transforms; the same code serves batch and stream."""
