"""Runtime utilities for all jobs: shared scratch space, safe output writes and size checks."""
