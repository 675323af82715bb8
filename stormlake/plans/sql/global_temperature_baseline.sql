SELECT baseline_temp FROM baseline
