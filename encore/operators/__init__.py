"""Generic DataFrame operators.  They take column names as arguments, so they
work on any table, not only the music-service schema."""
