"""staymart: a PySpark star-schema build and analytics suite for short-term rental extracts.

The package reads raw marketplace extracts (availability calendar, listing summaries, wide
listing details, neighbourhood list, review dates and review texts), cleans them, publishes a
star schema of six dimensions and one fact table, and answers market, host, review and data
quality questions over the same inputs. Everything runs as DataFrame / Spark SQL / Structured
Streaming plans so that Catalyst and adaptive execution choose the physical strategy.

Layout:
    sources    reading extracts (Parquet or CSV with the declared schemas) and writing tables
    functions  column expressions: money parsing, text normalisation, geodesy
    operators  DataFrame -> DataFrame building blocks: cleaning, night status, runs,
               graph components, proximity pairs, skew-aware joins
    plans      jobs of (spark, root): the star schema and the reports
    streaming  notice, review and calendar streams with checkpointed state
    settings   session settings the jobs are designed for on large clusters
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming", "settings"]
