"""Small read-only hash tables that travel inside an expression.

Spark has no array function that looks a key up in a hash table. Here the
table is a constant array of buckets: entry ``key`` lies in bucket ``key mod
size``, so a lookup inside ``transform`` or ``filter`` reads one short bucket.
The table is sent to each task with the plan, so callers bound its size.
"""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def constant(value: object, schema: str) -> Column:
    """A nested constant; the optimizer parses the JSON once."""
    return F.from_json(F.lit(json.dumps(value)), schema)


class HashTable:
    """Entries are dicts with a 64-bit integer ``h`` and the fields of the schema."""

    def __init__(self, entries: Iterable[dict], fields: str):
        entries = list(entries)
        self.size = max(1, 2 * len(entries))
        buckets: list[list[dict]] = [[] for _ in range(self.size)]
        for entry in entries:
            buckets[entry["h"] % self.size].append(entry)
        self.buckets = constant(buckets, f"array<array<struct<h:bigint,{fields}>>>")

    def find(self, key: Column) -> Column:
        """Array of the entries with this key; empty if there are none."""
        bucket = F.get(self.buckets, F.pmod(key, F.lit(self.size)).cast("int"))
        return F.filter(bucket, lambda entry: entry["h"] == key)
