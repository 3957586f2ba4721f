"""Connected parts of a graph small enough for one task."""

from vendalake.operators.graph import smallest_labels

__all__ = ["smallest_labels"]
