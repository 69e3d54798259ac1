"""tripyard: a Spark warehouse for city taxi trip records.

It lands monthly trip files as Parquet, stages the green, yellow and for-hire
feeds into typed layouts, removes reversed charges and repeated meter records,
builds a star schema with a monthly revenue mart, answers reporting questions
and audits every table with data checks. Everything is a DataFrame function,
so Catalyst plans each question end to end.
"""

__version__ = "0.1.0"
