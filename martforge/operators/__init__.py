"""Generic table operators: lookups, unknown members, compact keys, type-2 history,
graph reachability and data checks. They work on any DataFrame."""
