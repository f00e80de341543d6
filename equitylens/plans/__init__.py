"""End-to-end results: stock and industry indicators, overviews, ratings,
many-date backfills and the daily refresh."""
