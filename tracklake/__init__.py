"""Listening history and playlists for many music libraries, on Apache Spark."""
