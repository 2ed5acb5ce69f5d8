"""Data access: source files, versioned tables, the warehouse layout and typed claim views."""
