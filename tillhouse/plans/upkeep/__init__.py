"""Table maintenance jobs: corrections, change feeds, backfills, upserts and file layout."""
