"""DataFrame operators: splits, joins, profiles, histograms, model, feeds."""
