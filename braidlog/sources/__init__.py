"""Storage layer: record logs, input tables, output tables and scratch space."""
