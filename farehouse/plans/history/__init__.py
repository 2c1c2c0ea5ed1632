"""Table history and time travel: versions, clones and change logs."""
