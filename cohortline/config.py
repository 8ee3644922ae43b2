"""Run parameters shared by every job."""

from __future__ import annotations

import datetime as dt
import hashlib
from dataclasses import dataclass, field, replace


@dataclass(frozen=True)
class RunConfig:
    """Parameters of one daily run.

    ``run_date`` is the day the job runs; it processes the cohort of the day
    before. Days are ``yyyyMMdd`` integers and instants are epoch milliseconds,
    always read as UTC.
    """

    run_date: dt.date = dt.date(2024, 6, 16)
    # First cohort day of a range that ends with the processed cohort, for a
    # first delivery or a backfill; None: only that cohort.
    first_cohort: int | None = None
    # Tenant whose profiles and brands are extracted; compared exactly.
    application: str = "shop"
    # Links must be made strictly after this day ...
    link_cutoff_day: int = 20231231
    # ... and keys must be strictly longer than this many characters.
    min_key_chars_exclusive: int = 15
    # An update counts when one of its rows has a parent matching this LIKE
    # pattern, ignoring case.
    include_pattern: str = "demographics%"
    # Rows whose parent matches this LIKE pattern (ignoring case; ``_`` is the
    # one-character wildcard) never reach the extract.
    exclude_pattern: str = "tags_int%"
    # Interest scores at or above this value become labels.
    interest_threshold: float = 0.1
    # Target number of extract rows per delivered file.
    shard_target: int = 20000
    # Names of delivered extract, header and manifest files.
    file_prefix: str = "AUDX"
    # Names of the raw wide shards.
    shard_prefix: str = "audx-profile"
    # Record count written for the header file in the manifest.
    header_count: int = 1399
    # Instant used by the point-in-time reports (2024-06-30 00:00:00 UTC).
    as_of_ms: int = 1719705600000
    # Keys forced into the identities regardless of the day's filters; None
    # means every key of at most ``min_key_chars_exclusive`` characters.
    forced_keys: tuple[str, ...] | None = field(default=None)
    # Folder written by ``store_scores`` (scores by cohort plus the update
    # index). When set, daily jobs read one cohort partition for the day's
    # updates, and the snapshot reads only the cohorts its updates landed in.
    score_store: str | None = None
    # Folder written by ``store_votes`` (votes by month plus everyone's latest
    # votes at some instant). When set, daily jobs read only later votes.
    vote_store: str | None = None

    @property
    def cohort(self) -> int:
        """The processed cohort: the day before the run date, as yyyyMMdd."""
        day = self.run_date - dt.timedelta(days=1)
        return int(day.strftime("%Y%m%d"))

    @property
    def tag(self) -> str:
        """A short folder name that differs for any other configuration."""
        return f"cohort={self.cohort}-{hashlib.sha1(repr(self).encode()).hexdigest()[:12]}"

    @property
    def previous_day_text(self) -> str:
        return str(self.cohort)

    def for_cohort(self, cohort: int) -> "RunConfig":
        """The configuration whose processed cohort is ``cohort``."""
        day = dt.datetime.strptime(str(cohort), "%Y%m%d").date()
        return replace(self, run_date=day + dt.timedelta(days=1))


DEFAULT = RunConfig()
