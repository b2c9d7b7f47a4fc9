"""kilowatch: Spark-native analytics for smart electricity meter readings.

Raw pipe-delimited meter messages are parsed and validated into typed readings,
then aggregated into 15-second city and national consumption and voltage
ranges, running usage totals, key lookups and stored tables. Every operator is
a DataFrame-to-DataFrame function, so the same code runs on static tables and
on Structured Streaming sources.
"""

__all__ = ["schema", "session"]
