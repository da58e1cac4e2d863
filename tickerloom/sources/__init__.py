"""Readers and decoders for data published by the exchange."""
