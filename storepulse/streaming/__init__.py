"""Structured Streaming jobs: the collector, change capture, DAU and orders.

Every job reads a folder of landed files (or Kafka), keeps its read
positions in a checkpoint folder, and writes keyed tables or folders per load
that can be written again without harm, so a job stopped at any point resumes
from its checkpoint without loss or duplicates.
"""
