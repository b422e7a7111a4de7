"""Readers and writers: landed tables, REST pages, coin pages, frames, the tick topic, the lake."""
