"""DataFrame -> DataFrame transforms: gate, silver and gold builders, KPIs, validation, profiling, rules."""
