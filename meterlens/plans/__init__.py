"""Table-level jobs: each reads the landed tables under a folder and returns (or writes) a result."""
