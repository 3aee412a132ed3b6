"""tillflow: point-of-sale change-data-capture feeds turned into current-state
tables and an hourly sales report, as Spark DataFrame and Structured Streaming
jobs.  See the README for the layers, the run kinds and how to start them."""
