"""Sources and sinks: the loader's input tables, the stored candle table, the
ranged candle source (recorded or over HTTP) and raw JSON archives."""
