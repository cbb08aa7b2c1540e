"""Runnable jobs: each takes a SparkSession and the folder of raw tables.

Every job reads the raw Parquet tables under that folder by logical name and
returns a lazy DataFrame (jobs that must write, such as the build or the
publisher, write under the session's shared checkpoint folder first).
"""

from __future__ import annotations

import re
from importlib import resources

STANDALONE_MARK = "-- standalone"

# Statements may read these models as views of the library's own results; the
# models themselves are tested with rows worked out by hand.
BUILT_MODELS = ("cart_contents", "dim_payment_methods")


def has_expected_sql(name: str) -> bool:
    return (resources.files("martforge.jobs") / "sql" / f"{name}.sql").is_file()
