"""One function per job, each taking (spark, folder) and returning a
DataFrame; ``folder`` holds the landed tables as ``<name>.parquet``."""
