"""Named jobs: each reads the project's tables from a folder and returns one DataFrame."""
