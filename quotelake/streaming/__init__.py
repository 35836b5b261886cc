"""Structured Streaming jobs.

Each `start_...` function returns a running query that resumes from its checkpoint on restart. It
triggers every `interval`, or with `AVAILABLE_NOW` processes all available data and stops. Each job also
has a `(spark, data_dir)` query function that replays recorded tables through it and returns its output.

Messages can arrive days late and collectors have clock skew, so no job uses a watermark to drop late data.
"""
