"""Storage layer: table definitions, write modes and the :class:`Lake` read/write API."""

from barlake.lake.lake import Lake, WriteReport

__all__ = ["Lake", "WriteReport"]
