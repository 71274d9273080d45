"""DataFrame -> DataFrame operators: validation, enrichment, bars, versions,
series reports, audits and table checks."""
