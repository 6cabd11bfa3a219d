"""DataFrame operators: exact quantiles, stratified holdouts, effect models,
evaluation, profiling and data-quality checks."""
