"""Equity market data jobs on Spark.

Landed exchange files (listing pages, quote files and API responses,
broker reports, filing pages) become clean tables and analytics for a
whole market at once: ``bourse.plans`` holds one function per job,
``bourse.operators`` the DataFrame transformations behind them, and
``bourse.streaming`` the restartable loaders.
"""
