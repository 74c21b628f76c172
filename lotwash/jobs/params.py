"""Fixed run parameters of the packaged jobs, so that their results are repeatable.

A scheduled run would pass its own year and instant; these stand for one such run.
"""

from __future__ import annotations

import datetime as dt

# The run's year: the year the curation filters and per-year distances count from.
AS_OF_YEAR = 2026
# The run's instant, stamped on curated rows as audit_timestamp.
RUN_TS = dt.datetime(2026, 12, 31, 6, 0, 0, tzinfo=dt.timezone.utc)
# The cutoff date the daily schedule passes.
SCHEDULE_CUTOFF = "2020-01-01"
# Seed of every random decision.
SEED = 42
# Model years the read-back job asks for.
READBACK_YEARS = (2015, 2020)
# Rows per sample page.
PAGE_ROWS = 50_000
# Name of the published curated table.
TABLE_NAME = "lotwash_curated_listings"
