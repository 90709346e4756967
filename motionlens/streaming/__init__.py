"""Structured Streaming jobs: follow the sample table as it grows, keep each
user's newest samples as checkpointed state, and classify, featurise or
import every micro-batch with the same operators the batch jobs use."""
