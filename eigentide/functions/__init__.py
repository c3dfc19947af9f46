"""Scalar SQL expressions and the small numeric helpers that run inside tasks."""
