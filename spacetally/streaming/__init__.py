"""Structured Streaming jobs. Each keeps a result table current as landed files arrive;
sinks are idempotent per micro-batch, so a restart from the checkpoint neither loses nor
repeats a batch."""
