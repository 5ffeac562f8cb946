"""Jobs: each function takes ``(spark, path)``, reads the landed tables under
``path`` and returns one result DataFrame. The valuation graph they share is
:class:`markbook.plans.pipeline.Pipeline`."""
