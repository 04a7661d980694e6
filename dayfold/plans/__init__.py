"""Named jobs: each takes a session and a data-set folder and returns a DataFrame."""
