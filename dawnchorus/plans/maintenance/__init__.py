"""Jobs that keep stored tables current: merges, backfills, repairs and synchronisation."""
