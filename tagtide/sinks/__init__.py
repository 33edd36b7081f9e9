"""Leaderboard sinks: the console, an HTTP dashboard and a snapshot table."""
