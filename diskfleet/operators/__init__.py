"""DataFrame-to-DataFrame operators over drive records and their reports."""
