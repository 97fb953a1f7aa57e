"""Live jobs: Structured Streaming over growing read, alignment, pair and call folders."""
