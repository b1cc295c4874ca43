"""Estimates from mergeable, bounded-size sketches, for groups too large to aggregate exactly."""
