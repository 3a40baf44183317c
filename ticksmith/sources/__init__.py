"""Readers and decoders: tables, CSV tick lines, JSON messages, points."""
