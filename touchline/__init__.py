"""touchline: league-match data flows on Spark.

Flattens the landed match, standings and scorer feeds into typed tables,
builds staging, intermediate and mart models on them, serves the league,
team and player queries, and runs data checks, all as DataFrame plans.
"""

__version__ = "0.1.0"
