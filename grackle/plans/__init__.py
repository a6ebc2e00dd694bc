"""End-to-end jobs and reports wired from the operators."""
