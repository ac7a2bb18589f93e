"""Publishing reports."""

__all__ = []
