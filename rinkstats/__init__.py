"""Career statistics for adult recreational hockey leagues, built on Spark.

The package turns fetched league statistics pages into a player-line history,
replaces the latest season on each weekly refresh, rolls the history up into
career records with a primary team, publishes them as CSV, and answers the
explorer's filter, search, leaderboard and top-scorer questions. Every step is
a DataFrame transformation that Spark plans and distributes.
"""

__version__ = "0.1.0"
