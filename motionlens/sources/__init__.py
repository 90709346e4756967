"""Readers and writers: named tables with declared schemas, sample
validation with quarantine, CSV export parsing and the result sink."""
