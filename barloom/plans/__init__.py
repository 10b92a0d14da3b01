"""Named jobs: each reads a table folder and returns a result DataFrame."""
