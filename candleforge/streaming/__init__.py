"""Structured Streaming jobs: the tick producer, the tick consumer and the live signal detector."""
