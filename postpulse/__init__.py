"""postpulse: Spark jobs for social-media post analytics.

The library ingests nested JSON posts (batch or streaming), cleans them with
fixed spam and content tests, ranks hashtags, authors, locations and clients,
scores sentiment against a word lexicon and rolls the scores up by author,
location and country. Every job is a DataFrame transformation built from
Spark's own functions, so the same code runs locally and on a cluster.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
