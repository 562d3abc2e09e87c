"""playmart: a Spark-native listening-analytics warehouse.

Loads raw app-log lines and song files into typed staging tables, builds a
star schema (a song-play fact with user, song, artist and time dimensions),
checks declared keys and required columns, and answers listening reports,
all as DataFrame plans over Parquet.
"""
__version__ = "0.1.0"
