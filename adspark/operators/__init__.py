"""DataFrame-to-DataFrame transforms: normalization, attribution, sales,
the mart, keyed merges, audits and reports."""
