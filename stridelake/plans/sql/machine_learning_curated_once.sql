SELECT * EXCLUDE (magnitude) FROM matches
