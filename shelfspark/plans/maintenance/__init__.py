"""Table maintenance: data layout, statistics, summary tables, renumbering and trimming."""
