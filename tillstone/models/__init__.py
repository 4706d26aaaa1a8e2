"""The 14 models of the staging, intermediate and mart layers."""
