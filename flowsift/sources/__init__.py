"""Sources and sinks: input tables, raw captures, CSV exports, saved models and keyed tables."""
