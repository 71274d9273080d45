"""Structured Streaming jobs: streaming candle loads, tick bars and reject counts."""
