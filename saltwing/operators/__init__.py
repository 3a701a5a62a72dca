"""Operators on DataFrames and tables, by topic.

loading      lines, loading, backlog, load_reports, file_groups
storage      table_specs, cells, contents, versions, changes, rekeying, key_health
reading      counts, scans, lookups, estimates
search       documents, search
series       series, series_quality, series_stats, quantiles, normal_bands
events       events, diagnostics, event_context, time_joins
large data   hot_groups, ordering, runs
"""
