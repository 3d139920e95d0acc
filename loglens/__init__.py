"""loglens: web-server and user-behaviour log analytics on Spark.

Raw access-log lines and behaviour-topic records become typed DataFrames;
every report and live metric is a plain ``DataFrame -> DataFrame`` function
that runs unchanged on a batch table or a Structured Streaming source.
"""

__version__ = "0.1.0"
