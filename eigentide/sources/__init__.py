"""Table definitions, the versioned store and the shared scratch space."""
