"""DataFrame-to-DataFrame operators over clean pitches and the registry."""
