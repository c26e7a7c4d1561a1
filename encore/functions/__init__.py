"""Column functions: play-time parsing, epoch milliseconds, run stamps, genre text."""
