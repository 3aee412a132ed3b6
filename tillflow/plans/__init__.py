"""Table models, reports and pipeline runs built from the operators."""
