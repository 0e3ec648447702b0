"""voxlake: speech-request and speech-event analytics on Spark.

The package turns the raw inputs of a text-to-speech service (request bodies,
speech-service attempts, per-pod folders of one-JSON-file-per-event, the older
JSON-lines log, stored audio and download requests) into validated outcomes,
event tables and usage reports, in batch and as Structured Streaming jobs.

Layout:
  sources/    readers for the raw tables and folders, JSON-body classification
  functions/  Column helpers (formatting, rounding, tokenizing, time buckets)
  operators/  DataFrame -> DataFrame analytics and request processing
  plans/      named jobs taking (spark, data_root) and returning a DataFrame
  streaming/  Structured Streaming versions of the event analytics
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
