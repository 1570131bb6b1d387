"""Column expressions for sequence numbers, hash keys, positions, frames and payloads."""
