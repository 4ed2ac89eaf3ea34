"""Table storage with atomic multi-table transactions."""
