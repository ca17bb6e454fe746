"""DataFrame -> DataFrame operators: bars, indicators, signals, screens, research and policy."""
