"""Table readers and writers for staging folders, the lake, text feeds and databases."""
