"""Named jobs: each reads a data set folder and returns one result DataFrame."""
