"""Runtime utilities: shared scratch storage, size-checked broadcasts and concurrent actions."""
